from __future__ import annotations

import os

import pytest

#: Made-up texts: missing, blank, very short, very long, repeated, and with special tokens and rare characters.
ODD_TEXTS = [
    None, "", "  \n\t ", "a", "A", "The cat sat on the mat.", "The cat sat on the mat.", "don't <|endoftext|> stop", "ß漢字 🎉 x\x85y",
    "word " * 30_000, "x" * 70_000, "1234 !!! ???   \n\n  end  ", "naïve café “quoted”",
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Rows with NULLs, ties and columns whose names the operators also use."""
    rows = [(i, t, "en" if i % 3 else None, float(i)) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
