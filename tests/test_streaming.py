import datetime as dt
import tempfile

from tabulon.sources.tables import QUOTES
from tabulon.streaming.quotes import read_quarantine, read_target, upsert_quotes, write_batch


def _rows(spark, rows):
    return spark.createDataFrame(rows, QUOTES)


def test_upsert_replaces_and_removes_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    day = dt.date(2020, 1, 6)
    t = lambda h: dt.datetime(2020, 1, 6, h)
    # Made-up price rows: a valid first version, then an invalid correction (high below low).
    _rows(spark, [("AAA", day, 10.0, 11.0, 9.0, 10.5, 100, t(1)),
                  ("BBB", day, 5.0, 6.0, 4.0, 5.5, 50, t(1))]).coalesce(1).write.parquet(f"{base}/landing/a")
    args = (spark, f"{base}/landing/*", f"{base}/versions", f"{base}/ckpt")
    upsert_quotes(*args)
    assert sorted(r.ticker for r in read_target(spark, f"{base}/versions").collect()) == ["AAA", "BBB"]

    _rows(spark, [("AAA", day, 10.0, 8.0, 9.0, 10.5, 100, t(2)),
                  ("AAA", day, 10.0, 8.0, 9.0, 10.5, 100, t(2))]).coalesce(1).write.parquet(f"{base}/landing/b")
    upsert_quotes(*args)
    target = read_target(spark, f"{base}/versions").collect()
    assert [r.ticker for r in target] == ["BBB"]
    bad = read_quarantine(spark, f"{base}/versions").collect()
    assert [(r.ticker, r.reason) for r in bad] == [("AAA", "high below low")]

    # An older version arriving late never replaces the newer one; rerunning changes nothing.
    _rows(spark, [("AAA", day, 10.0, 12.0, 9.0, 11.0, 100, t(0))]).coalesce(1).write.parquet(f"{base}/landing/c")
    upsert_quotes(*args)
    upsert_quotes(*args)
    assert [r.ticker for r in read_target(spark, f"{base}/versions").collect()] == ["BBB"]
    assert len(read_quarantine(spark, f"{base}/versions").collect()) == 1


def test_batches_replay_and_split_alike(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    day, t = dt.date(2021, 3, 1), lambda h: dt.datetime(2021, 3, 1, h)
    # Made-up price rows: an invalid version and its correction, and one ticker that stays invalid.
    rows = [("CCC", day, 7.0, 6.0, 6.5, 6.8, 10, t(1)), ("CCC", day, 7.0, 7.5, 6.5, 6.8, 10, t(2)), ("DDD", day, 3.0, 1.0, 2.0, 2.5, 10, t(1))]
    write_batch(_rows(spark, rows), 0, f"{base}/one")
    for i, row in enumerate(rows):
        write_batch(_rows(spark, rows[:1]), i, f"{base}/many")  # what a stopped run left behind
        write_batch(_rows(spark, [row]), i, f"{base}/many")
    for read in (read_target, read_quarantine):
        one, many = (sorted(map(tuple, read(spark, f"{base}/{name}").collect())) for name in ("one", "many"))
        assert one == many
    assert len(read_quarantine(spark, f"{base}/one").collect()) == 2


def test_hourly_windows_are_wall_clock_hours_in_any_zone(spark):
    from tabulon.sources.tables import SITE_VISITS
    from tabulon.streaming.visits import close_open_windows, ingest_visits, read_hourly, stream_hourly_clicks

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        base = tempfile.mkdtemp(prefix="hourly-")
        ts = lambda d, h, m: dt.datetime(2025, 3, d, h, m)
        # Made-up visits around a daylight-saving change: two on time in the 02:00 hour
        # (one delivered twice), one on time at 03:10, one arriving seven hours late.
        rows = [
            (1, 10, ts(9, 2, 15), ts(9, 2, 20), 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, 1),
            (1, 10, ts(9, 2, 15), ts(9, 2, 50), 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, 1),
            (2, 11, ts(9, 2, 45), ts(9, 3, 5), 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, 0),
            (3, 12, ts(9, 3, 10), ts(9, 3, 11), 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, 1),
            (4, 13, ts(9, 1, 0), ts(9, 8, 1), 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, 1),
        ]
        spark.createDataFrame(rows, SITE_VISITS).coalesce(1).write.parquet(f"{base}/landing")
        ingest_visits(spark, f"{base}/landing", f"{base}/visits", f"{base}/ckpt/ingest")
        stream_hourly_clicks(spark, f"{base}/visits", f"{base}/hourly", f"{base}/late", f"{base}/ckpt/hourly")
        close_open_windows(spark, f"{base}/visits", f"{base}/hourly")
        close_open_windows(spark, f"{base}/visits", f"{base}/hourly")
        got = sorted(tuple(r) for r in read_hourly(spark, f"{base}/hourly").collect())
        assert got == [(ts(9, 2, 0), 2, 1, 0.5), (ts(9, 3, 0), 1, 1, 1.0)]
        late = [r.visit_id for r in spark.read.parquet(f"{base}/late").collect()]
        assert late == [4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_open_windows_close_without_reading_earlier_days(spark):
    from tabulon.sources.tables import SITE_VISITS
    from tabulon.streaming.visits import close_open_windows, ingest_visits, read_hourly, stream_hourly_clicks

    base = tempfile.mkdtemp(prefix="closing-")
    ts = lambda d, h, m=0: dt.datetime(2025, 3, d, h, m)
    visit = lambda i, at, logged, clicked: (i, 10, at, logged, 1.0, 30, 1.0, 1.0, "a", "c", "X", 0, clicked)
    # Made-up visits: in two closed hours, in three still open ones, one without a time and one arriving late.
    rows = [
        visit(1, ts(9, 2), ts(9, 2), 1), visit(2, ts(10, 1), ts(10, 2), 0), visit(3, ts(10, 1, 30), ts(10, 2), 1),
        visit(4, ts(10, 22), ts(10, 22), 1), visit(5, ts(11, 0), ts(11, 0), 0), visit(6, ts(11, 1), ts(11, 1), 1),
        visit(7, None, ts(11, 1), 1), visit(8, ts(10, 23), ts(11, 9), 1),
    ]
    spark.createDataFrame(rows, SITE_VISITS).coalesce(1).write.parquet(f"{base}/landing")
    ingest_visits(spark, f"{base}/landing", f"{base}/visits", f"{base}/ckpt/ingest")
    stream_hourly_clicks(spark, f"{base}/visits", f"{base}/hourly", f"{base}/late", f"{base}/ckpt/hourly")
    closed = [(ts(9, 2), 1, 1, 1.0), (ts(10, 1), 2, 1, 0.5)]
    assert sorted(map(tuple, read_hourly(spark, f"{base}/hourly").collect())) == closed
    # A broken file, made up for this test, fails every read of the first day.
    with open(f"{base}/visits/visit_date=2025-03-09/part-broken.parquet", "w") as f:
        f.write("not a table")
    for _ in range(2):
        close_open_windows(spark, f"{base}/visits", f"{base}/hourly")
        assert sorted(map(tuple, read_hourly(spark, f"{base}/hourly").collect())) == [
            *closed, (ts(10, 22), 1, 1, 1.0), (ts(11, 0), 1, 0, 0.0), (ts(11, 1), 1, 1, 1.0)
        ]


def test_windows_and_late_visits_define_their_source_once(spark, monkeypatch, tmp_path):
    from tabulon.streaming import visits as S

    defined, read, started = [], S.ingested_stream, []
    monkeypatch.setattr(S, "ingested_stream", lambda *args: defined.append(args) or read(*args))
    monkeypatch.setattr(S, "run_available", started.append)
    S.stream_hourly_clicks(spark, str(tmp_path), "/hourly", "/late", "/ckpt")
    assert (len(defined), len(started)) == (1, 2)


def test_stored_model_scores_new_visits_once(spark, monkeypatch):
    from tabulon.sources.tables import SITE_VISITS
    from tabulon.streaming import scores as S
    from tabulon.streaming.visits import ingest_visits

    base = tempfile.mkdtemp(prefix="scores-")
    at = lambda d, h: dt.datetime(2025, 6, d, h)

    def visit(i, logged, age=30, clicked=0, ts=None):
        return (i, i % 7, ts or logged, logged, 40.0 + i % 23, age, 50000.0 + i % 11, 100.0 + i % 17, "a", "c", "X", i % 2, clicked)

    # Made-up visits: 200 before the cutoff to learn from; later some new ones and some delivered again.
    old = [visit(i, at(1, i % 24), clicked=int(i % 23 > 12) if i % 5 else i % 2) for i in range(200)]
    spark.createDataFrame(old, SITE_VISITS).write.parquet(f"{base}/landing/a")
    S.store_click_model(spark.read.schema(SITE_VISITS).parquet(f"{base}/landing/a"), "2025-06-02", f"{base}/model")
    monkeypatch.setattr(S, "click_pipeline", None)

    def run():
        ingest_visits(spark, f"{base}/landing/*", f"{base}/visits", f"{base}/ckpt/ingest", ties=S.TIES)
        S.score_new_visits(spark, f"{base}/visits", f"{base}/model", f"{base}/scores", f"{base}/ckpt/scores", "2025-06-02")
        return sorted((r.visit_id, r.ts, r.prediction is None) for r in S.read_scores(spark, f"{base}/scores").collect())

    assert run() == []
    new = [visit(3, at(2, 1)), visit(300, at(2, 0)), visit(301, at(2, 1), age=None), visit(302, at(2, 2), ts=at(1, 5)), visit(302, at(2, 2), ts=at(1, 4))]
    spark.createDataFrame(new, SITE_VISITS).write.parquet(f"{base}/landing/b")
    want = [(300, at(2, 0), False), (301, at(2, 1), True), (302, at(1, 4), False)]
    assert run() == want and run() == want
    spark.createDataFrame([visit(300, at(3, 0), clicked=1), visit(303, at(3, 0))], SITE_VISITS).write.parquet(f"{base}/landing/c")
    assert run() == [*want, (303, at(3, 0), False)]
