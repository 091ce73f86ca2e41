import random

from airstrata.llm.corpus import BENCHMARK_SCHEMA
from airstrata.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import frame
from tests.llm.brute_force import containment
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def benchmark(spark, items):
    return frame(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        BENCHMARK_SCHEMA,
    )


def expected_pairs(rows, items):
    pairs = [
        (doc_id, item_id, containment(item_text, doc_text))
        for doc_id, doc_text in set(rows)
        for item_id, item_text in set(items)
    ]
    return sorted_rows(pair for pair in pairs if pair[2] >= 0.8)


def test_full_and_partial_contamination_matches_brute_force_across_item_sizes(spark):
    rng = random.Random(2)
    items = [
        (size, random_text(size, size)) for size in (2, 4, 5, 6, 9, 14, 20, 36, 59, 300)
    ]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        leaked_text = " ".join(
            words[: round(len(words) * rng.choice([1, 0.9, 0.85, 0.8, 0.5]))]
        )
        rows.append(
            (
                doc_id,
                f"{random_text(1_000 + doc_id, rng.choice([0, 30, 900]))} {leaked_text} {random_text(2_000 + doc_id, 9)}",
            )
        )
    expected = expected_pairs(rows, items)
    assert (
        sorted_rows(
            find_contamination(
                documents(spark, rows), benchmark(spark, items)
            ).collect()
        )
        == expected
    )
    assert {0.8, 1.0} <= {score for _, _, score in expected}


def test_detects_items_despite_case_punctuation_and_inserted_text(spark):
    words = random_text(0, 60).replace("ß", "s").split()
    reformatted_text = "“" + ",\n".join(words).upper() + "”"
    split_text = " ".join([*words[:30], random_text(1, 20_000), *words[30:]])
    matches_df = find_contamination(
        documents(spark, [(1, reformatted_text), (2, split_text)]),
        benchmark(spark, [(9, " ".join(words))]),
    )
    assert sorted(matches_df.collect()) == [(1, 9, 1.0), (2, 9, 52 / 56)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (1, random_text(7, 20)),
        (1, random_text(7, 20)),
        (None, random_text(10, 20)),
        (2, random_text(9, 20)),
        (3, None),
        (4, " ?! "),
    ]
    matches_df = find_contamination(edge_case_documents(spark), benchmark(spark, items))
    assert sorted_rows(matches_df.collect()) == expected_pairs(edge_case_rows(), items)
    clean_df = drop_contaminated(edge_case_documents(spark), benchmark(spark, items))
    expected = [
        row
        for row in edge_case_rows()
        if row[1] not in (random_text(7), random_text(9), random_text(10))
    ]
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert_input_columns_preserved(clean_df)


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, random_text(1))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
