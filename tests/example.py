"""Three synthetic products whose histories and panels are small enough to verify by hand."""

from tests.support import at, make_response_body, minute

AS_OF = at("01-05 12:00")
JAN_1, JAN_2, JAN_3, JAN_4 = (minute(f"01-0{day}") for day in (1, 2, 3, 4))

COMPLETE_PRODUCT = {
    "productType": 0,
    "couponHistory": [JAN_1, -15, 0, JAN_2, 250, -5, JAN_3, 0, 0],
    "csv": [
        [JAN_1, 2099, JAN_2, -1],
        [JAN_1 - 60, 999, JAN_2, 2199, JAN_2 + 600, 1999, JAN_4, -1],
        None,
        [JAN_1, 500, minute("01-05 12:00"), 450, minute("01-05 12:01"), 400],
        *[None] * 4,
        [JAN_3, 1499, JAN_4, -1],
    ],
    "categoryTree": [
        {"catId": 1, "name": "Home & Kitchen"},
        {"catId": 2, "name": "Storage"},
        {"catId": 3, "name": "Shelves"},
        {"catId": 4, "name": "Hooks"},
    ],
    "salesRanks": {
        "1": [JAN_2, 500, JAN_2 + 600, 300, JAN_4, -1],
        "2": [JAN_3, 40],
        "3": [JAN_3, 7],
        "9": [JAN_1, 1],
    },
}
PRICE_ONLY_PRODUCT = {
    "productType": 1,
    "couponHistory": [JAN_1, 100, 0],
    "csv": [None, [JAN_1, 500], *[None] * 7],
}
RANK_ONLY_PRODUCT = {
    "categoryTree": [{"catId": 2, "name": "Storage"}],
    "salesRanks": {"2": [JAN_4, 12]},
}

TOP_CATEGORIES = [("Home & Kitchen",)]


def responses(marketplace: str = "CA", first_id: int = 0) -> list[tuple]:
    products = {"A": COMPLETE_PRODUCT, "B": PRICE_ONLY_PRODUCT, "C": RANK_ONLY_PRODUCT}
    return [
        (response_id, marketplace, asin, 200, make_response_body(**product), AS_OF)
        for response_id, (asin, product) in enumerate(products.items(), first_id)
    ]
