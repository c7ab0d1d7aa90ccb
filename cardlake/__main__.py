from cardlake.command import main

main().show(truncate=False)
