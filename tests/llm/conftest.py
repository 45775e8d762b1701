"""Small corpus fixtures for the corpus operator tests. All texts are synthetic."""

import random

import pytest

from tests.llm.support import SCHEMA, generate_random_text


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case rows: duplicates, shared passages, nulls, repeats and a very long text."""
    rng = random.Random(7)
    passage = generate_random_text(rng, 90)
    article = generate_random_text(rng, 400)
    long_text = generate_random_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "two WORDS",
        "no\u00a0break and wide\u3000space, \x00 and \U0001f600 " * 20,
        article,
        article,
        article.replace(" ", " \n ", 5),
        f"{article} appended",
        f" {article}",
        "a" * 3_000,
        "a" * 200,
        "ab" * 101,
        "la " * 400,
        "la " * 50,
        long_text,
        long_text[70_000:71_000],
        f"{passage} between {passage}",
        *(
            f"{generate_random_text(rng, rng.randrange(60))} {passage} {generate_random_text(rng, 30)}"
            for _ in range(12)
        ),
        *(generate_random_text(rng, rng.randrange(1, 200)) for _ in range(20)),
    ]
    ids = rng.sample(range(-5, 500), len(texts))
    sources = [rng.choice(["web", "web", "books", None]) for _ in texts]
    duplicate_id_rows = [(600, generate_random_text(rng, 70), "web")] * 2 + [
        (600, passage, "web")
    ]
    null_id_rows = [(None, article, "web"), (None, "lost", None)]
    return [*zip(ids, texts, sources, strict=True), *duplicate_id_rows, *null_id_rows]


@pytest.fixture(scope="session")
def odd_docs(table, odd_rows):
    """Return the edge-case rows with extra columns that collide with operator column names."""
    extra_columns = [
        "id",
        "tag",
        "score",
        "spans",
        "document",
        "rate",
        "copy",
        "shuffle_key",
        "`a.b`",
    ]
    docs = table(SCHEMA, odd_rows).repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


@pytest.fixture(scope="session")
def no_docs(table):
    return table(SCHEMA, [])
