from pyspark.sql import functions as F

from notice_lake.operators.dedup import arrival_order, dedup_first

ROWS = "run_id string, source string, bid_no string, type_pos int, window_start date, page_no int, item_pos int, title string"


def test_first_row_wins_and_is_idempotent(spark):
    import datetime as dt

    w1, w2 = dt.date(2026, 4, 1), dt.date(2026, 4, 8)
    rows = [
        ("r", "s", "K1", 2, w1, 1, 0, "goods first window"),
        ("r", "s", "K1", 1, w2, 1, 5, "services later window"),
        ("r", "s", "K1", 1, w1, 2, 0, "services page 2"),
        ("r", "s", "K1", None, w1, 1, 0, "no type"),
        ("r", "s", "", 1, w1, 1, 1, "no id a"),
        ("r", "s", "", 1, w1, 1, 2, "no id b"),
        ("q", "s", "K1", 3, w2, 9, 9, "other run"),
    ]
    df = spark.createDataFrame(rows, ROWS).repartition(4)
    once = dedup_first(df)
    got = {(r.run_id, r.bid_no): r.title for r in once.collect()}
    assert got == {("r", "K1"): "services page 2", ("r", ""): "no id a", ("q", "K1"): "other run"}
    twice = dedup_first(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_arrival_order_is_dense_per_run(spark):
    import datetime as dt

    w1, w2 = dt.date(2026, 4, 1), dt.date(2026, 4, 8)
    # Arrival order: bid type position, then window, then page, then item.
    chains = [(1, w1), (1, w2), (2, w1), (None, w1)]
    rows = [
        ("r", "s", f"K{c}{p}{i}", t, w, p, i, "") for c, (t, w) in enumerate(chains) for p in (1, 2) for i in range(2)
    ] + [("q", "s", "Z", None, None, 1, 0, "")]
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    got = {(r.run_id, r.bid_no): r.arrival for r in arrival_order(df).collect()}
    order = [f"K{c}{p}{i}" for c in range(len(chains)) for p in (1, 2) for i in range(2)]
    assert [got[("r", k)] for k in order] == list(range(1, 17))
    assert got[("q", "Z")] == 1
