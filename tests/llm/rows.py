"""Small document tables made up for the tests."""

import random

SCHEMA = "doc_id long, text string, block int, keys string"


def made_up_documents(n=120, seed=3):
    """Invented texts with copies, shared passages, repeats inside a text, nulls and odd spacing."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["ta", "po", "réi", "mu"]) * draw.randint(1, 3) + str(draw.randint(0, 60))
    passage = " ".join(word() for _ in range(45))
    rows = [(0, None, 1, "x"), (1, "", 1, None), (2, " \n\t ", None, "x"), (3, "one", 0, "x")]
    for i in range(4, n):
        text = " ".join(word() for _ in range(draw.randint(1, 120)))
        kind = draw.random()
        if kind < 0.25:
            text += " " + passage + "  " + text[:40]
        elif kind < 0.45 and rows[-1][1]:
            text = rows[draw.randrange(4, len(rows))][1] if len(rows) > 5 else text
        elif kind < 0.55:
            text = f"{text}\n{text}"
        elif kind < 0.6:
            text = "a " * 300
        rows.append((i * 7 % 1000, text, i, "x"))
    return rows
