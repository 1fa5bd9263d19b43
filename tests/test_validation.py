"""Tests for which series validation retains when a response contains a single error."""

import json

import pytest

from shelftrace.operators.validation import HISTORIES, validate_responses
from tests.example import AS_OF, COMPLETE_PRODUCT, JAN_1
from tests.support import make_response_body, make_df


def changed(**overrides) -> str:
    return make_response_body(**COMPLETE_PRODUCT | overrides)


def with_slot(slot: int, series) -> str:
    return changed(
        csv=[
            series if i == slot else original
            for i, original in enumerate(COMPLETE_PRODUCT["csv"])
        ]
    )


def with_storage_ranks(series) -> str:
    return changed(salesRanks=COMPLETE_PRODUCT["salesRanks"] | {"2": series})


VALID_BODY = changed()

# Each case holds the HTTP status, the body (deliberately malformed where needed), the expected
# failure stage, and the retained series count per history (one digit each, in HISTORIES order).
CASES = {
    "sound": (200, VALID_BODY, None, "111113"),
    "refused": (429, VALID_BODY, "fetch", "000000"),
    "unanswered": (None, None, "fetch", "000000"),
    "no body": (200, None, "parse", "000000"),
    "cut short": (200, VALID_BODY[:-1], "parse", "000000"),
    "text after the end": (200, VALID_BODY + " oops", "parse", "000000"),
    "two documents": (200, f"{VALID_BODY},{VALID_BODY}", "parse", "000000"),
    "closes too much": (200, VALID_BODY + '],"x":[1', "parse", "000000"),
    "single quotes": (200, VALID_BODY.replace('"', "'"), "parse", "000000"),
    "text among numbers": (200, with_slot(2, [JAN_1, "n/a"]), "parse", "000000"),
    "null product": (200, '{"products": [null]}', "parse", "000000"),
    "empty product": (200, make_response_body(), None, "000000"),
    "second product": (
        200,
        json.dumps({"products": [COMPLETE_PRODUCT, {"csv": [[1]]}]}),
        None,
        "111113",
    ),
    "partial coupon": (
        200,
        changed(couponHistory=[JAN_1, 1]),
        "coupon_history",
        "000000",
    ),
    "unread coupons": (
        200,
        changed(couponHistory=[JAN_1], productType=1),
        None,
        "011113",
    ),
    "four slots": (
        200,
        changed(csv=COMPLETE_PRODUCT["csv"][:4]),
        "lightning_deal",
        "100000",
    ),
    "no slots": (200, changed(csv=[]), None, "100003"),
    "empty slot": (200, with_slot(1, []), None, "110113"),
    "unread slot": (200, with_slot(2, [None]), None, "111113"),
    "null price in 2011": (200, with_slot(1, [0, None]), "new_price_history", "110000"),
    "huge price": (200, with_slot(1, [JAN_1, 10**12]), None, "111113"),
    "null time": (200, with_slot(0, [None, 1]), "sales_history", "111000"),
    "time after 9999": (200, with_slot(3, [10**11, 1]), "sales_rank", "111100"),
    "null rank": (200, with_slot(3, [JAN_1, None]), None, "111113"),
    "null category series": (
        200,
        with_storage_ranks(None),
        "category_rank_history",
        "111111",
    ),
    "odd category series": (
        200,
        with_storage_ranks([JAN_1]),
        "category_rank_history",
        "111111",
    ),
    "null path entry": (
        200,
        changed(categoryTree=[None]),
        "category_rank_history",
        "111110",
    ),
    "no category ranks": (200, changed(salesRanks=None), None, "111110"),
}


@pytest.fixture(scope="module")
def validated(spark):
    rows = [
        (0, "CA", name, status, body, AS_OF)
        for name, (status, body, *_) in CASES.items()
    ]
    return {
        row.asin: row
        for row in validate_responses(make_df(spark, "responses", rows)).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_retains_series_parsed_before_first_error(validated, name):
    row, (*_, expected_stage, expected_counts) = validated[name], CASES[name]
    assert row.stage == expected_stage
    assert bool(row.reason) == (expected_stage is not None)
    assert "".join(str(len(row[history])) for history in HISTORIES) == expected_counts
