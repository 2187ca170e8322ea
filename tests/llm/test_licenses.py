import random
import textwrap
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.rows import collect_sorted_tuples
from tillstream.llm import licenses, queries
from tillstream.llm.license_templates import TEMPLATES


def test_detects_each_license_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 90)}\n\n{template}\n\n{generate_text(2, 90)}"
        for _, template in TEMPLATES
    ]
    actual = collect_sorted_tuples(
        licenses.scan_licenses(create_documents_df(spark, texts))
    )
    assert actual == [
        (doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_detection_tolerates_spelling_wrapping_comments_and_copyright_holders(spark):
    full_text = max(
        (template for name, template in TEMPLATES if name == "MIT"), key=len
    )
    reworded = (
        " ".join(full_text.split())
        .replace("any person", "anybody")
        .replace("MERCHANTABILITY", "SALE")
    )
    texts = [
        "\n".join(
            [
                *(f" * {line}" for line in textwrap.wrap(reworded, 60)),
                " */",
                generate_text(3, 20_000),
            ]
        ),
        "RELEASED  under the mit licence!\r\nCopyright (c) 2019 Made Up Ltd. All rights reserved.",
        "We discussed whether the MIT License suits the project.",
        f"{generate_text(4, 40)}. Licensed under CC BY-SA 4.0. {generate_text(5, 40)}",
    ]
    actual = collect_sorted_tuples(
        licenses.scan_licenses(create_documents_df(spark, texts)),
        "doc_id",
        "license",
        "dice < 1",
        "licenses",
    )
    assert actual == [
        (0, "MIT", True, ["MIT"]),
        (1, "All-Rights-Reserved", False, ["All-Rights-Reserved", "MIT"]),
        (2, None, None, []),
        (3, "CC-BY-SA-4.0", False, ["CC-BY-SA-4.0"]),
    ]


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_size_pruning_does_not_drop_matches(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(200)]
    templates = [(f"L{i}", text) for i, text in enumerate(texts[:10])]

    def find_best_match(text: str) -> tuple:
        doc_bigrams = set(pairwise(text.split()))
        template_bigrams = {
            name: bigrams
            for name, template in templates
            if (bigrams := set(pairwise(template.split())))
        }
        neg_dice, name = min(
            (-2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)), name)
            for name, bigrams in template_bigrams.items()
        )
        return (name, -neg_dice) if -neg_dice >= percent / 100 else (None, None)

    result_df = licenses.scan_licenses(
        create_documents_df(spark, texts), templates, percent
    )
    assert collect_sorted_tuples(result_df, "doc_id", "license", "dice") == [
        (doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_empty_input(spark):
    assert collect_sorted_tuples(
        licenses.scan_licenses(create_documents_df(spark, EDGE_CASE_TEXTS)), "licenses"
    ) == [([],)] * len(EDGE_CASE_TEXTS)
    docs = create_documents_df(
        spark, ["Licensed under CC BY 4.0"] * 3, ids=[None, 1, 1]
    )
    assert collect_sorted_tuples(licenses.scan_licenses(docs), "doc_id", "license") == [
        (None, "CC-BY-4.0"),
        (1, "CC-BY-4.0"),
    ]
    assert licenses.scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_scans_sample_corpus_without_python_udfs(spark, shop_folder, sample_texts):
    result_df = queries.license_scan(spark, shop_folder)
    expected = [
        (doc_id, "icense" in text or "rights reserved" in text)
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "license IS NOT NULL") == expected
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
