from oracle import _norm, assert_matches, duck_rows

from syncsmith.plans import settings, usage


def test_settings_match_a_plain_search(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        assert_matches(settings.settings_at_run(spark, f"{data_dir}/{folder}"), settings.SETTINGS_AT_RUN_SQL, f"{data_dir}/{folder}")


def test_rolling_clients_are_close_to_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    columns, rows = duck_rows(usage.EXACT_ROLLING_CLIENTS_SQL, root)
    got = usage.rolling_distinct_clients(spark, root)
    assert got.columns == columns
    exact = {r[:2]: r[2:] for r in rows}
    found = {tuple(r[:2]): tuple(map(_norm, r[2:])) for r in got.collect()}
    assert found.keys() == exact.keys() and all(found[k][:2] == exact[k][:2] for k in exact)
    for place in (2, 3):
        close = sum(abs(found[k][place] - exact[k][place]) <= 0.05 * exact[k][place] for k in exact)
        assert close >= 0.95 * len(exact)
