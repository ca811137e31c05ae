"""Small staged tables built inside tests (all values are made up)."""

import datetime as dt
from decimal import Decimal

POLICY_SCHEMA = (
    "policy_id string, policy_number string, customer_id string, product_line_code string, "
    "effective_date date, expiration_date date, bound_annual_premium decimal(18,2), "
    "bound_coverage_limit decimal(18,2), bound_deductible decimal(18,2), bound_status string, "
    "sales_channel string, _loaded_at timestamp_ntz")
CHANGE_SCHEMA = (
    "change_id string, policy_id string, change_effective_date date, change_type string, "
    "new_annual_premium decimal(18,2), new_coverage_limit decimal(18,2), "
    "new_deductible decimal(18,2), _loaded_at timestamp_ntz")
LINE_SCHEMA = ("product_line_code string, product_line_name string, line_of_business string, "
               "target_loss_ratio decimal(5,3), is_active boolean")

T0 = dt.datetime(2024, 1, 1)


def policy(pid, start, end, premium, limit, deductible, line="HOUSE", customer="C1"):
    return (pid, "PN-" + pid, customer, line, start, end, Decimal(premium), Decimal(limit),
            Decimal(deductible), "ACTIVE", "AGENT", T0)


def change(cid, pid, day, kind="ENDORSEMENT", premium=None, limit=None, deductible=None):
    money = [None if v is None else Decimal(v) for v in (premium, limit, deductible)]
    return (cid, pid, day, kind, *money, T0)


def lines(spark):
    return spark.createDataFrame([("HOUSE", "Householders", "Personal", Decimal("0.570"), True)],
                                 LINE_SCHEMA)
