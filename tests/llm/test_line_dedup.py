"""Tests for near-duplicate line removal."""

import itertools
import random

import pytest

from frostline.frames import create_small_df
from frostline.llm import line_dedup
from frostline.llm.line_dedup import remove_similar_lines, similar_line_report
from frostline.llm.set_filters import JaccardThreshold
from frostline.storage import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows


@pytest.mark.parametrize(("similarity", "paired_count"), [("0.8", 1024), ("0.5", 16)])
def test_deduplicated_lines_match_brute_force(
    large, monkeypatch, similarity, paired_count
):
    monkeypatch.setattr(line_dedup, "PAIRED_COUNT", paired_count)
    rng = random.Random(2)
    originals = [
        generate_text(rng, rng.choice([4, 5, 9, 10, 30, 200])) for _ in range(60)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(600)
    ]
    # Add a cluster large enough to be split across tasks, a transitive chain and two very long lines.
    lines += [
        apply_random_edits(
            rng, "the one line that very many pages have in their footer", 2
        )
        for _ in range(2000)
    ]
    lines += [
        " ".join(f"step{n}" for n in range(start, start + 12)) for start in range(20)
    ]
    lines += [" ".join(f"n{n}" for n in range(start, 20_000)) for start in (0, 100)]
    lines += ["", " \t", "a\tb c\rd", "d c b a a", "a b c d e"] * 3
    rng.shuffle(lines)
    texts = {
        doc_id * 7 % 401: "\n".join(lines[doc_id::400]) for doc_id in range(400)
    } | {-1: None, -2: ""}

    report = similar_line_report(documents(large, texts), float(similarity)).collect()
    assert {
        row.doc_id: row.text for row in report
    } == brute_force.without_similar_lines(texts, similarity)
    assert all(
        row.n_lines - row.n_removed == row.text.count("\n") + 1
        for row in report
        if row.text
    )


def test_signatures_and_filters_have_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PAIRED_COUNT", 24)
    rng = random.Random(3)
    originals = [
        generate_text(rng, n_words) for n_words in [*range(1, 30), 45, 50, 90, 100]
    ]
    texts = [
        apply_random_edits(rng, text, rng.randrange(len(text.split()) // 3 + 2))
        for text in originals * 20
    ]
    df = create_small_df(spark, enumerate(texts), "id int, text string").selectExpr(
        "*", "0 AS twin"
    )
    lines_df = materialize(
        line_dedup._get_distinct_lines(df).selectExpr("place.id AS serial", "line"),
        "lines",
    )
    sketch_df = materialize(line_dedup._build_frequency_sketch(lines_df), "rarity")
    sets = {
        line_id: set(brute_force.split_words(line))
        for line_id, line in lines_df.collect()
    }
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.permutations(sets, 2)
    }
    for similarity in (0.25, 0.5, 0.8, 0.9):
        threshold = JaccardThreshold(similarity)
        postings_df = materialize(
            line_dedup._build_postings(lines_df, sketch_df, 10**6, threshold),
            "postings",
        )
        joined_df = postings_df.alias("a").join(postings_df.alias("b"), "signature")
        candidates_df = joined_df.filter(threshold.may_match("a", "b")).filter(
            line_dedup._bitmap_filter(threshold)
        )
        expected_pairs = {
            pair for pair, value in similarities.items() if value >= similarity
        }
        assert len(expected_pairs) > 100 and expected_pairs <= set(
            rows(candidates_df.select("a.serial", "b.serial").distinct())
        )


def test_handles_threshold_ties_and_edge_case_rows(spark):
    records = [
        (1, "a b c d\n\nk l m"),
        (1, "a b c d\n\nk l m"),
        (2, "A B C D E\nk l m n"),
        (2, "d c b a"),
        (None, "m l k\nmine"),
        (3, None),
        (4, " \n"),
    ]
    df = documents(spark, records)
    cleaned_df = remove_similar_lines(df, ignore_case=True, keep_empty=False)
    assert_columns_preserved(cleaned_df, df)
    assert rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (None, "mine", 4),
        (1, "a b c d\n\nk l m", 14),
        (1, "a b c d\n\nk l m", 14),
        (2, "k l m n", 7),
    ]


def test_self_join_reuses_postings_exchange_and_does_not_copy_sketch_per_row(
    large, capsys
):
    lines_df = materialize(
        large.range(2).selectExpr("id AS serial", "'a b c' AS line"), "lines"
    )
    sketch_df = materialize(line_dedup._build_frequency_sketch(lines_df), "rarity")
    candidates_df = line_dedup._find_candidate_postings(
        lines_df, sketch_df, JaccardThreshold(0.8)
    )
    assert len(candidates_df.collect()) == 2
    candidates_df.explain()
    plan = capsys.readouterr().out
    assert "ReusedExchange" in plan and " AS table" not in plan
    assert not [
        plan_line
        for plan_line in plan.splitlines()
        if "Filter" in plan_line and "lambda" in plan_line
    ]


def test_sketch_collisions_produce_few_false_candidates(large):
    # About 1,500 of these words collide with another word in the frequency sketch.
    lines_df = materialize(
        large.range(40_000).selectExpr("id AS serial", "concat('word', id) AS line"),
        "lines",
    )
    sketch_df = materialize(line_dedup._build_frequency_sketch(lines_df), "rarity")
    assert (
        line_dedup._find_candidate_postings(
            lines_df, sketch_df, JaccardThreshold(0.8)
        ).count()
        < 300
    )


@pytest.mark.parametrize(("sieve_longs", "most_kept"), [(2**20, 3000), (1, 20_000)])
def test_bloom_filter_prunes_most_lines_without_false_negatives(
    large, monkeypatch, sieve_longs, most_kept
):
    monkeypatch.setattr(line_dedup, "_SIEVE_LONGS", sieve_longs)
    lines_df = large.range(20_000).selectExpr(
        "shiftleft(id % 7, 33) + id AS serial", "id"
    )
    candidate_ids_df = lines_df.filter("id % 20 = 0").select("serial")
    kept_rows = rows(
        line_dedup._bloom_filter_lines(lines_df, candidate_ids_df), "serial"
    )
    assert set(rows(candidate_ids_df)) <= set(kept_rows) and len(kept_rows) <= most_kept
