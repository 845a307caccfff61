import pytest


@pytest.fixture(scope="session")
def texts():
    """Invented texts: copies, near copies, shared passages, junk and odd rows."""
    words = [f"w{i * i % 97}x{i % 13}" for i in range(400)]
    long = " ".join(words)
    near = " ".join([*words[:200], "changed", *words[201:]])
    part = "A passage that several of these texts hold word for word, " + " ".join(words[50:60])
    rows = [long, long, near, part + " one", "two " + part, "Three\n" + part + "\nend", "short", "two words", "TWO Words", "", None]
    rows += ["ab" * 60, "é" * 80, "x " + "é" * 80, "same same same " * 30, " \t\n", long.upper(), "w" * 30_000]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]
