"""Customer profile, validation and duplicate-email rules, one case each, on made-up accounts."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import customers as cust

SCHEMA = ("customer_id string, first_name string, last_name string, email string, phone string, street string, "
          "city string, state string, zip_code string, country string, loyalty_points int, "
          "registration_date string, updated_at timestamp_ntz")
T = dt.datetime(2025, 1, 1)


def account(cid, email="a@b.co", phone=None, address=(None,) * 5, points=10, reg="2024-01-31", hours=0):
    return (cid, "Ann", "Lee", email, phone, *address, points, reg, T + dt.timedelta(hours=hours))


def test_profiles_take_latest_version_and_build_optional_address(spark):
    rows = [
        account("C1", points=100, hours=0), account("C1", points=1000, hours=5, address=("1 St", None, None, None, "X")),
        account("C2", points=None), account("C3", points=-5, address=(None, None, None, "00123", None)),
    ]
    got = {r.customer_id: r for r in cust.customer_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["C1"].segment == "Premium" and got["C1"].address.street == "1 St" and got["C1"].address.city is None
    assert got["C2"].segment is None and got["C2"].address is None
    assert got["C3"].segment == "Basic" and got["C3"].address.zip_code == "00123"


def test_validation_lists_every_broken_rule_in_order(spark):
    rows = [
        account("C1", email=None, points=None, reg="31/01/2024"),
        account("C2", email="  a b@c.de ", points=-1, reg="2024-02-30"),
        account("C3", email=" ok@mail.example ", points=0, reg="2024-02-29"),
        account("C4", email="x@@y.z", reg=None),
        account("C4", email="x@@y.z", reg=None),   # exact copy, reported once
    ]
    got = {r.customer_id: list(r.reasons)
           for r in cust.customer_account_validation(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "C1": ["email_missing", "points_missing", "registration_date"],
        "C2": ["email_format", "points_negative", "registration_date"],
        "C4": ["email_format", "registration_date"],
    }


def test_duplicate_emails_use_current_versions_and_normalized_text(spark):
    rows = [
        account("C1", email=" Shared@Mail.Example"), account("C2", email="shared@mail.example "),
        account("C3", email="shared@mail.example", hours=0), account("C3", email="own@mail.example", hours=2),
        account("C4", email=""), account("C5", email="  "),
    ]
    got = [(r.email, r.customer_count, list(r.customer_ids))
           for r in cust.duplicate_email_accounts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("shared@mail.example", 2, ["C1", "C2"])]


def test_identity_clusters_chain_through_email_then_phone(spark):
    rows = [
        account("C3", email="x@m.io", phone="555"), account("C1", email="X@M.IO "), account("C2", email=None, phone="555"),
        account("C4", email="solo@m.io", phone=""), account("C5", email="", phone="  "), account("C6", email=None, phone="  "),
    ]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in cust.customer_identity_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1),
                   "C5": ("C5", 2), "C6": ("C5", 2)}
