"""The functions that run inside tasks, against brute force and exact round trips on made-up texts."""

import base64
import bz2
import collections
import gzip
import lzma
import random
import re
import time
import urllib.parse
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardlake.llm import bpe, decontamination, language_id, secret_scan, simhash, warc

# A credential made up for the test.
PLAIN = 'password = "hunter2hunter2x"'


@pytest.mark.parametrize("fragment", [1, 512])
def test_forced_boundaries_give_the_ids_of_the_whole_text(fragment):
    path = bpe.vocabulary_path()
    with open(path, encoding="utf-8") as file:
        codec = bpe.ForcedBoundaryCodec(file.read(), fragment)
    whole = Tokenizer.from_file(path)
    pieces = ["'s", "'", "re", "ll", " ", "  ", "\n", "a", "B", "é", "ñ", "12", "!", "<|endoftext|>", "<|", "　", "日本", "😀", "'ve", "q", "zx", "\x00"]
    choose = random.Random(5)
    texts = ["", "x" * 3000, " " * 2000 + "y"] + ["".join(choose.choices(pieces, k=choose.randint(1, 12))) for _ in range(20_000)]
    ids = [np.frombuffer(codec.encode(t.encode()), np.int32).tolist() for t in texts]
    assert ids == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts


def test_two_million_blanks():
    path = bpe.vocabulary_path()
    with open(path, encoding="utf-8") as file:
        codec = bpe.ForcedBoundaryCodec(file.read())
    for text in (f"a{' ' * 2_000_000}b", "\n" * 5000 + "!", "x" + "\u2003 \t" * 3000, " " * 1000 + "<|endoftext|>" + " " * 1001 + "'s"):
        assert np.frombuffer(codec.encode(text.encode()), np.int32).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_decoding_part_of_a_character():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.ForcedBoundaryCodec(file.read())
    first = np.frombuffer(codec.encode("😀".encode()), np.int32).tolist()[:1]
    assert codec.decode(pa.array([first, None], pa.list_(pa.int32()))).to_pylist() == ["�", None]


@pytest.mark.parametrize(
    "layers",
    [
        [urllib.parse.quote],
        [urllib.parse.quote, urllib.parse.quote],
        [lambda t: "".join(f"\\u{ord(c):04x}" for c in t)],
        [lambda t: base64.b64encode(t.encode()).decode()] * 2,
        [lambda t: base64.b64encode(gzip.compress(t.encode())).decode()],
        [urllib.parse.quote, lambda t: base64.b64encode(gzip.compress(t.encode())).decode()],
    ],
)
def test_secrets_are_found_under_layers(layers):
    hidden = PLAIN
    for wrap in layers:
        hidden = wrap(hidden)
    text = f"é {hidden} end"
    (kind, start, end, layer), *_ = secret_scan.scan(text)
    assert kind == "assign" and layer and 2 <= start < end <= 2 + len(hidden)
    assert "hunter2" not in secret_scan.mask(text, [{"start": start, "end": end}])


def base64_of(data):
    return base64.b64encode(data).decode()


# Fills more than one line of base64, also when compressed.
FILLING = " ".join(f"{n * n * 7919 % 10007}" for n in range(60)).encode()
BODY = FILLING + b" " + PLAIN.encode() + b" " + FILLING


@pytest.mark.parametrize(
    "hidden",
    [
        base64_of(gzip.compress(gzip.compress(BODY))),
        base64_of(bz2.compress(lzma.compress(BODY))),
        urllib.parse.quote(gzip.compress(BODY)),
        repr(gzip.compress(BODY)),
        "".join(f"\\x{b:02x}" for b in zlib.compress(BODY)),
        base64.encodebytes(BODY).decode(),
        base64.encodebytes(gzip.compress(BODY)).decode().replace("\n", "\r\n"),
        base64_of(b"\x01" + BODY),
        base64_of(b"\xff" + BODY),
        base64_of(PLAIN.encode("utf-16")),
        base64_of(gzip.compress(PLAIN.encode("utf-16-be"))),
        base64_of(gzip.compress(FILLING) + gzip.compress(BODY)),
        base64_of(gzip.compress(PLAIN.encode())[:-8] + bytes(8)),  # a checksum made wrong for the test
        base64_of(bz2.compress(PLAIN.encode())[:-4] + bytes(4)),
        base64_of(b"x^2 " + PLAIN.encode()),
    ],
)
def test_secrets_are_found_in_layers_of_bytes(hidden):
    text = f"é\n{hidden} end"
    found = [f for f in secret_scan.scan(text) if f[0] == "assign"]
    assert found and all(2 <= start < end <= 3 + len(hidden) for _, start, end, _ in found)
    masked = secret_scan.mask(text, [{"start": s, "end": e} for _, s, e, _ in found])
    assert not [f for f in secret_scan.scan(masked) if f[0] == "assign"]


def test_large_contents_compressed_twice(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 1000)
    noise = base64_of(random.Random(7).randbytes(9000))
    body = "\n".join(noise[i : i + 15] for i in range(0, len(noise), 15)) + f"\n{PLAIN}\n" + base64.encodebytes(BODY).decode()
    found = secret_scan.scan(base64_of(gzip.compress(gzip.compress(body.encode()))))
    assert [f[0] for f in found] == ["assign"]


@pytest.mark.parametrize("before", range(940, 1010, 3))
def test_secrets_across_the_end_of_a_piece(monkeypatch, before):
    monkeypatch.setattr(secret_scan, "PIECE", 1000)
    monkeypatch.setattr(secret_scan, "MADE", 64)
    text = ("lorem " * 200)[:before] + " password   =   hunter2hunter2x " + "dolor " * 300
    assert [f[0] for f in secret_scan.scan(base64_of(gzip.compress(text.encode())))] == ["assign"]


def test_many_secrets_in_one_layer_take_time_in_proportion():
    def took(n):
        text = base64_of("".join(f"é token={i:012d} " for i in range(n)).encode())
        start = time.process_time()
        assert len(secret_scan.scan(text)) >= n
        return time.process_time() - start

    assert took(40_000) < 8 * took(10_000) + 1


def test_plain_secrets():
    text = f"{PLAIN} AKIA{'B' * 14} {'0af9' * 4} token=short secret: token:abcdefghijkl"
    assert [(k, text[a:b]) for k, a, b, _ in secret_scan.scan(text)] == [
        ("assign", 'password = "hunter2hunter2x'), ("access", "AKIA" + "B" * 14), ("hex", "0af9" * 4),
    ]
    assert secret_scan.scan("") == []


def contaminated_by_brute_force(texts, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))

    phrases = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            phrases.setdefault(tuple(w[i : i + 13]), set()).add(name)
    found = {}
    for number, text in enumerate(texts):
        w, hit, names = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[i : i + n])):
                    names |= owners
                    hit.update(range(i, i + n))
        if hit:
            found[number] = (sorted(hit), names)
    return found


def test_index_finds_every_passage():
    choose = random.Random(3)

    def text(n):
        return choose.choice([" ", ", "]).join(choose.choices(["a", "B", "c", "é", "Z9"][: choose.randint(1, 5)], k=n))

    for _ in range(150):
        items = [(str(i), text(choose.choice([0, 1, 3, 13, 14, 20]))) for i in range(choose.randint(0, 5))]
        texts = [text(choose.choice([0, 1, 5, 30, 60])) + " q " + (items[0][1] if items else "") for _ in range(5)]
        phrases = decontamination.Phrases([(i, t.encode()) for i, t in items])
        found = {d: (w.tolist(), names) for d, w, names in phrases.search([decontamination.words_of(t.encode()) for t in texts])}
        assert found == contaminated_by_brute_force(texts, items)


def test_removal_spans_merge_neighbours():
    assert decontamination.removal_spans("one, two; three four", [0, 1, 3]) == [(0, 8), (16, 20)]


def test_candidate_groups_are_linked_like_all_pairs():
    choose = random.Random(4)
    for _ in range(40):
        low, block = choose.getrandbits(48), choose.randrange(4)
        turned = {(choose.getrandbits(choose.choice([2, 5, 16])) << 48) | (low ^ choose.choice([0, *(1 << b for b in range(4))])) for _ in range(40)}
        turn = 16 * block
        prints = np.array([((t >> turn) | (t << (64 - turn))) & (2**64 - 1) for t in turned], np.uint64)
        links = [pair for a, b in simhash._spanning_links((block << 48) | low, prints) for pair in zip(a.tolist(), b.tolist())]
        near = [(a, b) for a in prints.tolist() for b in prints.tolist() if (a ^ b).bit_count() <= 3]
        assert parts(links) == parts(near)


def parts(links):
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {frozenset(g) for g in group.values()}


def test_page_text_and_metadata():
    page = b"<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<br>two</p><script>x='<p>'</script><a href='/x'>go</a></body></html>"
    metadata, text = warc.derive("<urn:1>", "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=none-such", page)
    assert text.decode() == "One\ntwo\ngo"
    lines = metadata.decode().split("\r\n")
    assert {"title: A & B", "outlink: /x", "http-status-line: HTTP/1.1 200 OK", f"source-payload-digest: {warc.digest(page)}"} <= set(lines)
    assert warc.derive(None, None, None)[1] == b""


HTML = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


@pytest.mark.parametrize("opened", ["<title>", "<!--", "<script>", "<a href=", "<a href='", "<a ", "</title "])
def test_a_long_page_of_unclosed_tags(opened):
    started = time.process_time()
    warc.derive(None, HTML, opened.encode() * 200_000)
    assert time.process_time() - started < 20  # hours, if each tag were followed to the page's end


def test_bodies_compressed_and_plain():
    page = b"<title>A &amp; B</title><p>one<p>two <a href='/x>y'>three</a>"
    packed = f"{HTML}\r\nContent-Encoding: gzip"
    metadata, text = warc.derive(None, packed, gzip.compress(page[:20]) + gzip.compress(page[20:]))
    assert text.split(b"\n")[:2] == [b"A & B", b"one"]
    assert b"title: A & B\r\noutlink: /x>y\r\n" in metadata
    assert warc.derive(None, packed, page)[1] == text  # not compressed after all
    assert warc.derive(None, "HTTP/1.1 200 OK\r\nContent-Type: text/plain", b"a <b> &amp;  c")[1] == b"a <b> &amp; c"


def test_character_references_of_any_length():
    assert warc.page_text(f"&#{'9' * 5000};&#{'0' * 5000}65;&#x42;") == "�AB"


def ngrams_by_hand(text):
    """Runs of up to three letters, where one blank at an end of the word may stand for a letter."""
    counts = collections.Counter()
    for word in "".join(c.lower() if c.isalpha() else " " for c in text).split():
        padded = f" {word} "
        grams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
        counts.update(g for g in grams if len(g.strip()) >= max(1, len(g) - 1))
    return sorted(counts.values())


@pytest.mark.parametrize("at_once", [1 << 20, 7])
def test_ngrams_belong_to_their_own_text(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", at_once)
    texts = ["one two, three", "", "7", "éa b", "Straßen und Wege; und Wege"]
    for part in language_id.slices(texts):
        group, _, count = language_id.count_ngrams(texts[part], np.arange(part.start, part.stop))
        for i in range(part.start, part.stop):
            assert sorted(count[group == i].tolist()) == ngrams_by_hand(texts[i])
