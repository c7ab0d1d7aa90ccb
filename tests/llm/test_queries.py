"""The columns that the corpus queries return, against plain Python over the whole tables, nulls and repeated rows included."""

import hashlib
import os
import re
import zlib

import pytest

from cardlake.llm import queries, secret_scan, simhash
from cardlake.llm.tables import read_text_table

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return [(r["doc_id"], r["text"] or "", r["text"]) for r in read_text_table(spark, ODD, "documents").select("doc_id", "text").collect()]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_secret_findings(spark, docs):
    expected = []
    for i, text, _ in docs:
        found = [(m.start(), 0, m.end()) for m in secret_scan.ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        expected.append((i, *(sum(f[1] == k for f in found) for k in range(3)), sha(listed)))
    assert rows(queries.secret_findings(spark, ODD), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=str)


def test_text_statistics(spark, docs):
    expected = []
    for i, text, _ in docs:
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + n for at in places.values() if len(at) > 1 for k in at for n in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = queries.document_quality(spark, ODD)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected, key=str)
    assert found.filter("base_failed and kept").count() == 0 < found.filter("kept").count()


def test_fingerprints(spark, docs):
    found = queries.near_duplicate_components(spark, ODD)
    assert rows(found, "doc_id", "fingerprint") == sorted(((i, f"{simhash.fingerprint(t.encode()):016x}") for i, t, _ in docs), key=str)
    for a in found.collect():
        assert a["component_id"] <= a["doc_id"]


def test_benchmark_contamination(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item in read_text_table(spark, ODD, "benchmark").collect():
        w = words(item["text"])
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item["item_id"]))
    sizes, expected = {len(w) for w in windows}, []
    for i, text, _ in docs:
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[k : k + size])):
                    items |= owners
                    hit.update(range(k, k + size))
        expected.append((i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w)))
    found = queries.benchmark_contamination(spark, ODD)
    assert rows(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected, key=str)


def test_predictions_on_held_out_documents(spark, docs):
    whole = {i: text for i, _, text in docs}
    found = queries.document_languages(spark, ODD).collect()
    names = {r["doc_id"]: r["lang"] for r in read_text_table(spark, ODD, "documents").select("doc_id", "lang").collect()}
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, whole[r["doc_id"]] or "")))
    told = [r["lang_pred"] == names[r["doc_id"]] for r in found if r["held_out"] and names[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(told) >= 0.95 * len(told) > 100


def test_token_ids(spark, docs):
    from tokenizers import Tokenizer

    from cardlake.llm import bpe

    whole, expected = Tokenizer.from_file(bpe.vocabulary_path()), []
    for i, text, _ in docs:
        ids = whole.encode(text, add_special_tokens=False).ids
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(whole.decode(ids, skip_special_tokens=False))))
    assert rows(queries.token_ids_round_trip(spark, ODD), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=str)
