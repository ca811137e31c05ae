import datetime as dt
import os

import pytest

CLAIM_SCHEMA = ("claim_id string, product_line_code string, is_open boolean, days_open int, "
                "case_reserve decimal(18,2), net_paid decimal(28,2), incurred_loss decimal(28,2)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_end_series_equals_aging_recomputed_at_each_month_end(spark, data_root, folder):
    from perilstack.plans.warehouse import Warehouse

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    w = Warehouse.from_path(spark, path)
    series = w.claims_aging_month_end_series
    cols = ["product_line_code", "bucket_order", "open_claim_count", "case_reserve",
            "net_paid_to_date", "incurred_loss", "avg_days_open", "max_days_open"]
    for month_end in [dt.date(2025, 3, 31), dt.date(2025, 8, 31), dt.date(2025, 12, 31)]:
        at_m = w.with_params(as_of=month_end)
        at_m.override("dim_policy", w.dim_policy)
        expected = {tuple(r) for r in at_m.claims_aging.select(*cols).collect()}
        got = {tuple(r) for r in series.where(f"as_of_date = '{month_end}'").select(*cols)
               .collect()}
        assert got == expected


def test_chain_ladder_matches_hand_computation(spark, small_dir):
    from collections import defaultdict

    from perilstack.plans import actuarial
    from perilstack.plans.warehouse import Warehouse

    w = Warehouse.from_path(spark, small_dir)
    tri = w.paid_loss_triangle.collect()
    cells = defaultdict(dict)
    for r in tri:
        cells[(r.product_line_code, r.accident_month)][r.development_month] = \
            float(r.cumulative_paid)
    by_line = defaultdict(dict)
    for (line, acc), row in cells.items():
        by_line[line][acc] = row
    out = {(r.product_line_code, r.accident_month): r for r in
           actuarial.chain_ladder_ibnr(w.paid_loss_triangle, w.fct_claims).collect()}
    for line, accs in by_line.items():
        factors = {}
        for k in range(23):
            num = sum(row[k + 1] for row in accs.values() if k + 1 in row and k in row)
            den = sum(row[k] for row in accs.values() if k + 1 in row and k in row)
            factors[k] = num / den if den != 0 else 1.0
        for acc, row in accs.items():
            latest = max(row)
            ultimate = row[latest]
            for j in range(latest, 23):
                ultimate *= factors[j]
            got = out[(line, acc)]
            assert got.latest_development_month == latest
            assert abs(got.ultimate_paid - ultimate) <= 1e-6 * max(1.0, abs(ultimate))
