import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, component string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: random words, exact and near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeéilmnoprstu") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = say(25), say(120)
    found = {3 * k: say(rng.randint(1, 90)).capitalize() + rng.choice([".", "!\n", ""]) for k in range(40)}
    found |= {200 + k: base for k in range(4)}
    for k in range(12):
        changed = base.split(" ")
        for _ in range(k):
            changed[rng.randrange(120)] = f"new{k}x{rng.randrange(99)}"
        found[300 + k] = " ".join(changed)
    found |= {400 + k: f"{say(10)} {passage} {say(k)}" for k in range(5)}
    odd = [None, "", " ", "\n\t", "a", "A b", "x" * 300, "ab " * 900, "日本語 текст", "don't we'll 'S", "<|endoftext|> 12 345", "é" * 60, "... --- ...", "nul\x00byte"]
    return found | {500 + k: text for k, text in enumerate(odd)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names also occur in results."""
    rows = [(i, t, None if i % 7 == 0 else "en", None, len(t or ""), "s", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
