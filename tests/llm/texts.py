"""Texts that the tests of corpus operators share.  All of them are made up for the tests."""

PHRASE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [
    None, "", " ", "\n\n\t", "word", "Ünïcode wörds — and “quotes” ñandú", "a\x00b\x1cc\x1fd", "###$$$ %%% <<>> || & *",
    PHRASE, PHRASE, f"{PHRASE} and {PHRASE.upper()}; {PHRASE}", "x " * 500, "same line here\nsame line here\nother\n\nsame line here",
    "Released under the MIT License.", "mit license mit license, MIT-license! apache license", "a" * 5000,
    "The GNU General Public License, version 3. " * 3, "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
    "<|endoftext|> in a text DON'T it's <|startoftext|>x", " ".join(f"w{i % 977}" for i in range(30_000)), "é" * 300 + " end",
]


def documents(spark, texts=ODD, source=lambda i: f"host{i % 3}"):
    """A table like ``documents`` with an extra column whose name an operator also gives to a result."""
    rows = [(i, text, source(i), "kept as it is") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string")
