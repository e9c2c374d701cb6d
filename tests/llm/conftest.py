import os
from pathlib import Path

import pytest

# Python workers of a local session import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")])
)

#: Made-up texts with the odd cases that every text operator must take.
ODD_TEXTS = [
    None, "", " ", "\n\n \t", "word", "a  b\n c <s> </s>", "don't we'll 'sabc 12,5% ...", "  two  spaces ", "x" * 5000,
    "naïve café ÀÉÎ ß ☃ 日本語 \u00a0nbsp\x1cfs", "<|endoftext|>mid<|endoftext|> end", "▁mark▁ and tab\tend\r\n",
    "e\u0301 combining \u0301alone ΑΣ Σ", "word word word\nword word word", "🙂🙂 \x00 nul",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, a NULL id and columns whose names clash with results."""
    rows = [(i, t, "own", -1) for i, t in enumerate(ODD_TEXTS)] + [(4, "word", "own", -1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int")
