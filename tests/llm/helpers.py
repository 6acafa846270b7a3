"""Small tables and plain versions of the text operators to compare with."""

from __future__ import annotations

import random
import re

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, source string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(draw: random.Random, n: int) -> str:
    """Invented words."""
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 5))) for _ in range(n))


def texts(seed: int = 1) -> list[tuple]:
    """Invented documents: unique ones, copies, edited copies, a shared
    passage, and odd rows."""
    draw = random.Random(seed)
    shared, base = sentence(draw, 60), sentence(draw, 80)
    words = base.split()
    rows = [sentence(draw, draw.randint(5, 90)) for _ in range(12)]
    rows += [base, base, " ".join([*words[:40], "changed", *words[41:]]), " ".join(words[:-3])]
    rows += [f"{sentence(draw, 30)}\n{shared}\t{sentence(draw, 20)}" for _ in range(5)]
    rows += [f"{shared} {shared}", "x " * 70, "", None, " \n ", "one", "Three short words", "three SHORT words", "aaaa" * 60]
    return [(i, text, f"host{i % 2}" if i % 7 else None) for i, text in enumerate(rows)]
