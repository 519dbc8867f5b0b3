"""Golden cases for the two address validators; every address and domain here is made up for the test."""

from __future__ import annotations

import pytest

from leadflow.operators.validation import assess_address_risk, validate_addresses

ADDRESSES = [
    ("s1.test", " Jane.Doe@Shop-One.test\t", "valid", "ok"),
    ("s2.test", "jane..doe@shop-one.test", "invalid", "bad_syntax"),
    ("s3.test", ".jane@shop-one.test", "invalid", "bad_syntax"),
    ("s4.test", "jane@@shop-one.test", "invalid", "bad_syntax"),
    ("s5.test", "jane@nowhere.test", "invalid", "unknown_domain"),
    ("s6.test", "jane@mailinator.com", "invalid", "disposable_domain"),
    ("s7.test", "info@shop-one.test", "risky", "role_account"),
    ("s8.test", "ab12345@shop-one.test", "risky", "suspicious_local_part"),
    ("s9.test", "temp7@shop-one.test", "risky", "suspicious_local_part"),
    ("s10.test", "jane@mystore.myshopify.com", "accept_all", "catch_all_domain"),
    ("s11.test", "owner@gmail.com", "valid", "ok"),
]
DOMAINS = [("shop-one.test", True, None), ("mailinator.com", True, True), ("mystore.myshopify.com", None, True),
           ("gmail.com", True, True), ("nowhere.test", False, None)]


@pytest.fixture(scope="module")
def frames(spark):
    leads = spark.createDataFrame([(d, e) for d, e, _, _ in ADDRESSES] + [("s12.test", None)],
                                  "platform_domain STRING, email STRING")
    facts = spark.createDataFrame(DOMAINS, "domain STRING, has_mx BOOLEAN, has_a BOOLEAN")
    return leads, facts


def test_first_validator(frames):
    leads, facts = frames
    got = {r["platform_domain"]: (r["status"], r["reason"], r["should_send"])
           for r in validate_addresses(leads, facts).collect()}
    assert "s12.test" not in got
    for dom, _, status, reason in ADDRESSES:
        send = {"valid": True, "invalid": False, "risky": False, "accept_all": True}[status]
        assert got[dom] == (status, reason, send), dom


def test_second_validator(frames):
    leads, facts = frames
    got = {r["platform_domain"]: r for r in assess_address_risk(leads, facts, allow_risky=True).collect()}
    assert got["s1.test"]["address"] == "jane.doe@shop-one.test"
    assert got["s8.test"]["suspicious"] and got["s8.test"]["status"] == "risky" and got["s8.test"]["should_send"]
    assert got["s7.test"]["role"]
    assert got["s11.test"]["free"] and got["s11.test"]["status"] == "valid"
    # The second validator's catch-all test is an exact domain match, so a store subdomain is valid.
    assert got["s10.test"]["status"] == "valid"
    assert got["s6.test"]["disposable"] and got["s6.test"]["status"] == "invalid"
    assert not got["s5.test"]["domain_ok"]
