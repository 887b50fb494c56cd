"""Each job with an exact answer against its reference SQL, on generated and odd tables."""

import pytest
from wearline.plans import (backtest_sql,
                            telemetry)


def test_reference_sql_for_fixed_score_example():
    # Six (score, label) pairs with a tie at 0.9 and a score on the grid at 0.29.
    import duckdb

    con = duckdb.connect()
    con.execute("""CREATE VIEW scored_cycles AS SELECT * FROM (VALUES
        (1, 'M', 'v', 's', 1, 1, 1, 1, 0.9), (2, 'M', 'v', 's', 1, 2, 1, 0, 0.9),
        (3, 'M', 'v', 's', 1, 3, 1, 1, 0.6), (4, 'M', 'v', 's', 1, 4, 1, 0, 0.4),
        (5, 'M', 'v', 's', 1, 5, 1, 1, 0.29), (6, 'M', 'v', 's', 1, 6, 1, 0, 0.1))
        t(score_id, model_name, model_version, source, engine_id, cycle, horizon, label, score)""")
    assert con.execute(backtest_sql.BEST_THRESHOLD_SQL).fetchall()[0][2:4] == (0.11, pytest.approx(0.882353, 1e-6))
    assert con.execute(backtest_sql.ROC_AREA_SQL).fetchall()[0][2] == pytest.approx(0.611111, 1e-6)
    assert con.execute(backtest_sql.PR_AREA_SQL).fetchall()[0][2] == pytest.approx(0.627778, 1e-6)
