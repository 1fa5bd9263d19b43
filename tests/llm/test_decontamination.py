import random

import pytest

from shelftrace.llm import decontamination
from shelftrace.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.plain_templates import contains_item
from tests.llm.support import documents, make_edge_case_rows, text
from tests.support import assert_same_rows, make_df

# These benchmark questions are synthetic.
WALK_TEMPLATE = "{} walks {} {} to meet {} at the old mill, and {} then rides back with {} for {} {}."
ITEMS = [
    (1, WALK_TEMPLATE.format("Tom", 3, "miles", "Ana", "Tom", "her", 12, "miles")),
    (2, text(2, 40)),
    (3, "Which river flows through the capital of the north?"),
    (4, "Too short for windows."),
    (5, "Add 1 cm 2 cm 3 cm 4 cm 5 cm 6 cm 7 cm."),
    *[(6, None), (7, ""), (None, text(8, 20)), (2, text(2, 40))],
]


def benchmark(spark, items=ITEMS):
    return make_df(spark, "item_id long, text string", items)


def make_contaminated_docs(*passages: str) -> list[tuple[int, str]]:
    return [
        (i, f"{text(50 + i, 30)} {passage} {text(90 + i, 30)}")
        for i, passage in enumerate(passages)
    ]


def test_matches_items_with_consistent_slot_substitutions(spread):
    rows = make_contaminated_docs(
        ITEMS[0][1],
        WALK_TEMPLATE.format(
            "Mary Ann", "1,250.5", "km", "Li", "Mary Ann", "him", "twenty one", "km"
        ),
        ITEMS[0][1].upper(),
        ITEMS[2][1].lower(),
        text(2, 13),
        ITEMS[4][1],
        WALK_TEMPLATE.format("Bo", 4, "km", "Bo", "Cy", "him", 4, "hours"),
        ITEMS[0][1].replace("mill", "bridge").replace("Tom", "Bo"),
        text(2, 12),
        ITEMS[3][1],
        "Buy 9 kg 8 kg 7 kg 6 kg 5 kg 4 kg 3 kg.",
    )
    matches_df = find_benchmark_matches(documents(spread, rows), benchmark(spread))
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "n_changed_slots"),
        [(0, 1, 0), (1, 1, 4), (2, 1, 0), (3, 3, 0), (4, 2, 0), (5, 5, 0), (9, 4, 0)],
    )


def test_quantities_match_across_unit_formats(spark):
    template = "A van goes {} for {} and then {} for {} to reach the port."
    item = template.format("60 mph", "15 dollars", "40 mph", "9 dollars")
    rows = make_contaminated_docs(
        template.format("90 km/h", "20 euros", "70 km per h", "8 euros"),
        template.format("90kph", "$20", "70kph", "$8"),
        template.format(
            "ten miles per hour", "2 hours 5 min", "six miles per hour", "1 hour 9 min"
        ),
        template.format("90 km", "20 euros", "70 euros", "8 km"),
        template.format("90 or so", "20 euros", "70 or so", "8 euros"),
    )
    # A document's leading unit must not attach to the previous document's trailing number.
    rows += [(8, "It ends with 5"), (9, f"km {item}")]
    docs_df = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    matches_df = find_benchmark_matches(docs_df, benchmark(spark, [(1, item)]))
    assert_same_rows(matches_df.select("doc_id"), [(0,), (1,), (2,), (9,)])


QUESTION_TEMPLATES = [
    "{a} has {x} {u} and buys {y} more at the market. How many {u} does {a} have now?",
    "{a} gives {b} {x} {u}. How many does {b} have?",
    "A heater draws {x} {u} and a lamp draws {y} {u}. How many {u} do they draw together?",
    "Find the mean of {x}, {y}, {z}, {x}, {z}, {y}, {y}, {x}, {z}, {z}, {x} and {y}.",
    "{a} kauft {x} {u} und schenkt {b} davon {y} {u}. Wie viele {u} bleiben {a} dann übrig?",
    "Si {a} achète {x} {u} pour {b}, combien lui en reste-t-il après en avoir perdu {y} ?",
    "In {b}, {a} paid ${x} for {y} {u} and later sold all of them for ${z}. Did {a} gain or lose?",
    "What is {x} + {y}?",
]
QUESTION_PREFIXES = [
    "",
    "Question: ",
    "Q: ",
    "Exercise\n",
    "We met in London. ",
    "Problem 12. ",
    "(a) ",
]


def make_question_variant(template: str, rng: random.Random) -> str:
    names = rng.sample(
        ["Bob", "Mary Ann", "Émile", "Li", "Jean-Luc", "O'Neil", "Priya"], 2
    )
    numbers = [
        "7",
        "12",
        "1,250.50",
        "nine",
        "twenty-one",
        "zwölf",
        "hundertdreißig",
        "cinco",
    ]
    unit = rng.choice(["watts", "kilowatts", "pears", "Äpfel", "km", "stamps", "kWh"])
    return template.format(
        **dict(zip("abxyzu", [*names, *rng.sample(numbers, 3), unit]))
    )


def test_embedded_variant_flags_match_reference(spark):
    rng = random.Random(0)
    items = [
        template.format(a="Tom", b="Ana", x=3, y=3, z=8, u="apples")
        for template in QUESTION_TEMPLATES
    ]
    variants = [
        rng.choice(QUESTION_PREFIXES) + make_question_variant(template, rng)
        for template in QUESTION_TEMPLATES * 25
    ]
    # Add variants with shuffled word order, and variants with some words or punctuation replaced.
    shuffled = [
        " ".join(rng.sample(variant.split(), len(variant.split())))
        for variant in variants
    ]
    noise = [
        "Bob",
        "4",
        "per",
        "many",
        "5kg",
        "km/h",
        "$2.50",
        "of",
        "\n",
        ",",
        "her",
        "hours",
    ]
    perturbed = [
        " ".join(
            rng.choice(noise) if rng.random() < 0.08 else word
            for word in variant.split(" ")
        )
        for variant in variants * 3
    ]
    passages = variants + shuffled + perturbed
    rows = [
        (i, f"{text(i, 20)}.\n{passage} {text(-i, 9)}")
        for i, passage in enumerate(passages)
    ]
    flags_df = flag_contaminated(
        documents(spark, rows), benchmark(spark, enumerate(items))
    )
    flagged = [is_flagged for _, is_flagged, *_ in sorted(flags_df.collect())]
    assert flagged == [
        any(contains_item(content, item) for item in items) for _, content in rows
    ]
    assert (
        all(flagged[:200])
        and sum(flagged[200:400]) <= 2
        and 100 < sum(flagged[400:]) < 500
    )


@pytest.mark.parametrize("lead_in", ["Exercise ", "Exercise 3 "])
def test_matches_short_items_after_adjacent_prefix(spark, lead_in):
    items = [
        "Tom owes the bank far too much",
        "Who wrote the long winter novel",
        "Why not?",
        "42",
    ]
    rows = make_contaminated_docs(
        f"{lead_in}Bob owes the bank far too much",
        f"{lead_in}who wrote the long winter novel",
        f'{lead_in}: "Why not?"',
        "and why not go in 42 ways",
        "Answer: 17.",
    )
    matches_df = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, enumerate(items))
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 2)])


def test_saturated_filter_does_not_change_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 8)
    words = text(2, 20).split()
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:])), (3, text(2, 15))]
    docs_df = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    assert_same_rows(find_benchmark_matches(docs_df, benchmark(spark)), [(3, 2, 3, 0)])


def test_returns_one_flag_per_edge_case_row(spark):
    contaminated_rows = [
        (None, text(8, 20)),
        *[(1, f"{text(1, 40_000)} {text(2, 14)}")] * 2,
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    expected = [(doc_id, False, 0, 0, 0) for doc_id, _ in make_edge_case_rows()]
    expected += [(None, True, 1, 8, 0), (1, True, 1, 2, 0), (1, True, 1, 2, 0)]
    assert_same_rows(flag_contaminated(docs_df, benchmark(spark)), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark)),
        documents(spark, make_edge_case_rows()),
    )


def test_empty_inputs_flag_nothing(spark):
    docs_df = documents(spark, make_contaminated_docs(ITEMS[0][1]))
    assert_same_rows(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)
    assert flag_contaminated(docs_df.limit(0), benchmark(spark)).collect() == []
