"""Small synthetic corpora for tests."""

import random

from stormledger.workspace import create_local_dataframe

DOCUMENTS = "doc_id long, text string"
# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row key size range task shard slot content run kept block stream offset position label "
    "features score probability spans ids length start part host rule verdict vector cell a.b"
).split()

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "the same row comes twice in this table"),
    (5, "the same row comes twice in this table"),
    (None, "a row that has no id at all"),
    (-(2**63), "ünï ✓ 字 😀 \x00 <|endoftext|> ~ İ"),
    (2**63 - 1, " ".join(f"w{i % 5003}" for i in range(200_000))),
    (6, "x" * 30_000),
]


def documents(spark, rows, schema=DOCUMENTS):
    """Create a multi-partition DataFrame from ``rows``, adding any missing ``COLLIDING_COLUMNS``."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = [
        f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).coalesce(2)


def random_words(seed, num_words):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def collect_rows(df, *columns):
    """Collect the selected columns as a list of tuples."""
    return [tuple(row) for row in df.select(*columns).collect()]


def uses_python(df):
    """Return whether the physical plan has an operator that runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
