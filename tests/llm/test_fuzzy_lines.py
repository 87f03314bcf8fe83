"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bidloom.llm import fuzzy_lines, segments
from bidloom.llm.fuzzy_lines import (
    LineMatchConfig,
    block_masks,
    remove_similar_lines,
    compute_simhash,
    filter_by_edit_distance,
)
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    generate_words,
    add_clashing_columns,
)
from tests.support import assert_rows

SPARK_HASH_SEED = 42


def majority_bits(hashes) -> int:
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def remove_near_duplicate_lines(rows, max_bits: int, threshold_pct: int) -> list[tuple]:
    def normalize_and_hash(line: str) -> tuple[str, int]:
        words = regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())
        hashes = {xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words}
        return " ".join(words), majority_bits(hashes)

    def is_match(left, right) -> bool:
        (a, simhash_a), (b, simhash_b) = left, right
        is_candidate = a and b and (simhash_a ^ simhash_b).bit_count() <= max_bits
        max_edits = (100 - threshold_pct) * max(len(a), len(b)) // 100
        return is_candidate and brute_force.edit_distance(a, b) <= max_edits

    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    roots = set(
        brute_force.groups([normalize_and_hash(line) for _, line in lines], is_match)
    )
    deduped = [lines[i] for i in sorted(roots)]
    return [
        (doc_id, "\n".join(line for key, line in deduped if key == doc_id))
        for doc_id, _ in rows
    ]


def test_simhash_is_bitwise_majority_for_any_word_count(spark):
    rng = random.Random(0)
    sizes = (1, 2, 7, 8, 14, 254, 255, 256, 999)
    hash_arrays = [[rng.getrandbits(64) - 2**63 for _ in range(n)] for n in sizes]
    hash_arrays += [[value] * n for value in (0, -1) for n in (255, 256, 70_000)]
    df = spark.createDataFrame(
        list(enumerate(hash_arrays)), "number int, hashes array<long>"
    )
    expected = list(enumerate(map(majority_bits, hash_arrays)))
    for input_df in (df, df.union(df).union(df).coalesce(1)):
        actual = [
            (i, simhash % 2**64) for i, simhash in compute_simhash(input_df).collect()
        ]
        assert sorted(actual) == expected


@pytest.mark.parametrize("lines", [0, 10**4, 10**6, 10**11])
@pytest.mark.parametrize("max_bits", [0, 3, 5])
def test_similar_simhashes_share_a_blocking_key_at_any_corpus_size(lines, max_bits):
    rng = random.Random(0)
    masks = block_masks(lines, max_bits)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_bits))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_edit_distance_filter_is_exact_at_threshold(spark):
    rng = random.Random(2)
    words = ["a", "b", "ab", "ba", "éß", "abc"]
    lines = [rng.choices(words, k=rng.randint(4, 12)) for _ in range(400)]
    pairs = [
        (line, apply_random_edits(line, seed, seed % 4))
        for seed, line in enumerate(lines)
    ]
    pairs += [
        *zip(lines, lines[1:100]),
        (["a"] * 3, ["a"] * 5),
        (["a"], ["a", *generate_words(3, 400)]),
    ]
    rows = []
    for pair_id, pair in enumerate(pairs):
        a, b = map(" ".join, pair)
        distance = brute_force.edit_distance(a, b)
        rows += [
            (pair_id, delta, distance - delta, a, b)
            for delta in (0, 1)
            if delta <= distance
        ]
    schema = "number int, lack int, edits int, line_a string, line_b string"
    result_df = filter_by_edit_distance(
        spark.createDataFrame(rows, schema), F.col("edits")
    )
    assert_rows(
        result_df.drop("edits"), [(pair_id, 0) for pair_id in range(len(pairs))]
    )


@pytest.mark.parametrize(("max_bits", "percent"), [(3, 90), (8, 96)])
def test_deduplication_matches_brute_force(spark, max_bits, percent):
    rng = random.Random(1)
    chain = [generate_words(1, 70)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    variants = [
        apply_random_edits(generate_words(seed % 3, 60), seed, seed % 4)
        for seed in range(70)
    ]
    reordered = [rng.sample(generate_words(0, 60), 60) for _ in range(3)]
    lines = [" ".join(words) for words in (*chain, *variants, *reordered)] + [
        "",
        "***",
    ] * 3
    rng.shuffle(lines)
    rows = [
        (-start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    result_df = remove_similar_lines(
        documents(spark, rows), LineMatchConfig(max_bits, percent / 100)
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        remove_near_duplicate_lines(rows, max_bits, percent),
    )
    assert result_df.agg(F.sum("n_removed")).first()[0] > len(lines) - len(set(lines))


def add_typos(line: str, rng: random.Random, n_edits: int) -> str:
    """Add synthetic typos, of one type or mixed, at evenly spaced, leading or random positions."""
    evenly_spaced = [(2 * n + 1) * len(line) // (2 * n_edits) for n in range(n_edits)]
    positions = rng.choice(
        [evenly_spaced, range(n_edits), rng.sample(range(len(line)), n_edits)]
    )
    edit_types = rng.choice([[0], [1], [2], [0, 1, 2]])
    chars = list(line)
    for i in positions:
        chars[i] = ("z", "z" + line[i], "")[rng.choice(edit_types)]
    return "".join(chars)


def test_default_config_matches_on_edit_similarity_only(spark):
    rng, lines = random.Random(3), []
    for seed in range(45):
        line = " ".join(generate_words(seed, 2 + seed % 15))
        lines += [line, add_typos(line, rng, len(line) // 10 + (seed % 4 == 0))]
    rows = list(enumerate(lines))
    expected = remove_near_duplicate_lines(rows, 64, 90)
    assert 30 <= sum(not text for _, text in expected) < 45
    assert_rows(
        remove_similar_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize(
    ("percent", "task_segments"), [(10, 200), (4, 10**6), (60, 10**6)]
)
def test_candidates_include_all_pairs_within_threshold(
    spark, monkeypatch, percent, task_segments
):
    monkeypatch.setattr(segments, "_TASK_SEGMENTS", task_segments)
    rng = random.Random(percent)
    node_ids = {}
    true_pairs = set()
    for length in (*range(1, 130), *range(130, 8000 // max(percent, 10), 23)):
        line = "".join(rng.choices(rng.choice(["ab", "abcdeéß语𐐨 "]), k=length))
        variants = {
            line,
            *(add_typos(line, rng, length * percent // 100) for _ in range(3)),
        }
        for text in sorted(variants):
            node_ids.setdefault(text, len(node_ids))
        for a, b in combinations(variants, 2):
            if brute_force.edit_distance(a, b) <= max(len(a), len(b)) * percent // 100:
                true_pairs.add(frozenset((node_ids[a], node_ids[b])))
    rows = [
        (n, n, text, len(text), len(text) * percent // 100)
        for text, n in node_ids.items()
    ]
    schema = "node long, root long, normal string, length int, edits int"
    candidates_df = segments.candidate_pairs(
        spark.createDataFrame(rows, schema), percent / 100
    )
    assert len(true_pairs) > 300 and true_pairs <= set(
        map(frozenset, candidates_df.collect())
    )


def make_lines_df(spark, texts):
    rows = [(n, n, text, len(text), len(text) // 10) for n, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "node long, root long, normal string, length int, edits int"
    )


def test_unrelated_lines_sharing_a_phrase_are_not_candidates(spark):
    rng = random.Random(4)
    alphabet = "abcdefghijklmnopqrstuvwxy"
    affixes = (
        ["".join(rng.choices(alphabet, k=100)) for _ in range(2)] for _ in range(200)
    )
    texts = [" for further information see ".join(pair) for pair in affixes]
    lines_df = make_lines_df(spark, [*texts, texts[0][5:]])
    assert_rows(segments.candidate_pairs(lines_df, 0.1), [(0, 200)])


def test_character_codes_use_one_byte_per_character(spark):
    texts = ["plain 12", "größe", "语言 𐐨x", "éß语𐐨" * 3]
    result_df = make_lines_df(spark, texts).select(
        "normal", F.hex(segments._character_codes())
    )
    codes = (bytes(char.encode()[-1] for char in text) for text in texts)
    assert_rows(
        result_df, [(text, code.hex().upper()) for text, code in zip(texts, codes)]
    )


def test_character_code_collisions_do_not_cause_false_matches(spark):
    rows = [(1, "ééééé ééééé"), (2, "ũũũũũ ũũũũũ")]
    assert "é".encode()[-1] == "ũ".encode()[-1]
    assert_rows(
        remove_similar_lines(documents(spark, rows)).select("doc_id", "text"), rows
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_pairs_are_verified_in_batches_when_text_volume_is_large(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_LEAST_PASS_CHARACTERS", 3000)
    texts = [
        " ".join(apply_random_edits(generate_words(n % 2, 15), n, n % 3))
        for n in range(12)
    ]
    pairs = list(combinations(range(len(texts)), 2))
    edges_df = fuzzy_lines._verify_pairs_in_batches(
        make_lines_df(spark, texts),
        LineMatchConfig(),
        spark.createDataFrame(pairs, "a long, b long"),
    )

    def is_match(a: str, b: str) -> bool:
        return brute_force.edit_distance(a, b) <= max(len(a), len(b)) // 10

    assert_rows(edges_df, [(a, b) for a, b in pairs if is_match(texts[a], texts[b])])
    assert len({uri.rpartition("/")[0] for uri in edges_df.inputFiles()}) == 3


def test_prefix_filter_prunes_unrelated_lines_and_keeps_near_duplicates(spark):
    line, unrelated = (" ".join(generate_words(seed, 60))[:400] for seed in (1, 2))
    near_duplicates = [
        line[40:],
        line[:-40],
        "z" * 40 + line[40:],
        "z" * 20 + line[:-20],
    ]
    rows = [(line, other) for other in (*near_duplicates, unrelated)]
    pairs_df = spark.createDataFrame(rows, "line_a string, line_b string")
    assert_rows(
        pairs_df.filter(fuzzy_lines._passes_prefix_filter(F.lit(40))), rows[:-1]
    )


def test_most_unrelated_substrings_are_pruned_before_join(spark, monkeypatch):
    rng, join_row_counts = random.Random(8), {}
    texts = ["".join(rng.choices("abcdefgh", k=400)) for _ in range(100)]
    lines_df = make_lines_df(spark, [*texts, texts[0][7:]])
    original_alias = type(lines_df).alias

    def spy_alias(df, name):
        join_row_counts[name] = df.count()
        return original_alias(df, name)

    monkeypatch.setattr(type(lines_df), "alias", spy_alias)
    assert_rows(segments.candidate_pairs(lines_df, 0.1), [(0, 100)])
    assert join_row_counts["a"] <= join_row_counts["b"] < 1.2 * join_row_counts["a"]


def test_unrelated_long_lines_are_pruned_before_alignment(spark, monkeypatch):
    error_expr = F.raise_error("aligned").cast("int")
    monkeypatch.setattr(fuzzy_lines, "_edits_part_by_part", lambda a, b: error_expr)
    # Synthetic spam in which every word is repeated.
    pair = [
        " ".join(word for word in generate_words(seed, 300) for _ in range(9))[:6000]
        for seed in (1, 2)
    ]
    pairs_df = spark.createDataFrame([pair], "line_a string, line_b string")
    assert filter_by_edit_distance(pairs_df, F.lit(600)).count() == 0


def test_snippet_filter_bound_is_tight_with_one_edit_per_snippet(spark):
    line = "".join(random.Random(9).choices("abcdeéß语𐐨 ", k=60)) * 50
    # Synthetic typos: one substitution or one insertion in each of the first 300 snippets.
    variants = (
        regex.sub("(..)(.)(...)", edit, line, count=300)
        for edit in (r"\1z\3", r"\1z\2\3")
    )
    rows = [(n, variant, line) for n, variant in enumerate(variants)]
    pairs_df = spark.createDataFrame(rows, "number int, line_a string, line_b string")
    assert_rows(pairs_df.filter(fuzzy_lines._passes_snippet_filter(F.lit(299))), [])
    assert_rows(filter_by_edit_distance(pairs_df, F.lit(300)), [(0,), (1,)])


def test_lines_with_inserted_and_deleted_words_are_compared_in_short_chunks(
    spark, monkeypatch
):
    original_call = F.call_function

    def reject_long_input(name, a, *args):
        error_expr = F.raise_error("compared at length").cast("int")
        return F.when(F.length(a) > 400, error_expr).otherwise(
            original_call(name, a, *args)
        )

    monkeypatch.setattr(F, "call_function", reject_long_input)
    monkeypatch.setattr(
        F, "levenshtein", lambda a, b: reject_long_input("levenshtein", a, b)
    )
    rows = []
    # Synthetic near-duplicates of ordinary prose and of a single sentence repeated many times.
    for pair_id, words in enumerate(
        [generate_words(1, 600), generate_words(2, 25) * 100]
    ):
        edited_words = [word for n, word in enumerate(words) if n % 70 != 5]
        edited_words[300:300] = ["some", "added", "words"]
        rows.append((pair_id, " ".join(words), " ".join(edited_words)))
    pairs_df = spark.createDataFrame(rows, "number int, line_a string, line_b string")
    max_edits = LineMatchConfig().allowed_edits(F.length("line_a"), F.length("line_b"))
    assert_rows(filter_by_edit_distance(pairs_df, max_edits), [(0,), (1,)])


def test_anchored_upper_bound_never_underestimates_edit_distance(spark):
    rng, pairs = random.Random(11), [("", ""), ("", "ab"), ("ab" * 40, "")]
    for length in range(20, 220, 2):
        line = "".join(rng.choices(rng.choice(["a", "ab", "abcdeéß语𐐨 "]), k=length))
        pairs += [
            (line, add_typos(line, rng, length // 20)),
            (line, line[17:] + line[:17]),
        ]
    rows = [(a, b, brute_force.edit_distance(a, b)) for a, b in pairs]
    pairs_df = spark.createDataFrame(rows, "a string, b string, distance int")
    upper_bound = fuzzy_lines._anchored_edit_upper_bound(F.col("a"), F.col("b"))
    assert pairs_df.filter(upper_bound >= F.col("distance")).count() == len(rows)


def test_segment_match_is_pruned_when_following_segments_have_too_many_edits(spark):
    rng = random.Random(12)
    alphabet = "abcdefghijklmnopqrstuvwxy"
    line, unrelated = ("".join(rng.choices(alphabet, k=400)) for _ in range(2))
    # Synthetic typos: a shared passage with seven edits shortly after its first segment.
    passage = line[180:194] + "z" * 4 + line[198:204] + "z" * 3 + line[207:211]
    passage += "".join("z" + line[i + 1 : i + 9] for i in range(211, 238, 9))
    lines_df = make_lines_df(
        spark, [line, unrelated[:180] + passage + unrelated[238:], line[7:]]
    )
    candidates = set(map(tuple, segments.candidate_pairs(lines_df, 0.1).collect()))
    assert (0, 2) in candidates and (0, 1) not in candidates


def test_normalize_line_joins_lowercase_words_with_single_spaces(spark):
    rng = random.Random(10)
    lines = ["".join(rng.choices("aZé7语𐐀\u0301   \t,-", k=n % 30)) for n in range(600)]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    expected = (
        " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())) for line in lines
    )
    result_df = lines_df.select("line", fuzzy_lines._normalize_line(F.col("line")))
    assert_rows(result_df, list(zip(lines, expected)))


def test_handles_edge_case_rows(spark):
    long_line = " ".join(generate_words(1, 30_000))
    many_lines = "\n".join(f"line {n} of {-n}" for n in range(3000))
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, "Größe: 12!\n\n--\nGRÖßE 12\r\nend\n"), ("Größe: 12!\n\n--\nend\n", 6, 1)),
        ((4, "End."), ("", 1, 1)),
        ((5, "twice\nend"), ("twice", 2, 1)),
        ((5, "twice\nend"), ("twice", 2, 1)),
        ((5, "same id"), ("same id", 1, 0)),
        ((None, "same id\nno id"), ("no id", 2, 1)),
        ((6, long_line), (long_line, 1, 0)),
        (
            (7, f"{long_line} more\n{many_lines}\nmore {long_line}"),
            (many_lines, 3002, 2),
        ),
    ]
    result_df = remove_similar_lines(
        add_clashing_columns(documents(spark, (row for row, _ in cases)))
    )
    assert_rows(
        result_df.select(
            "doc_id", "text", "n_lines", "n_removed", "row", "kept", "`a.b`"
        ),
        [
            (doc_id, *expected, "mine", "mine", "mine")
            for (doc_id, _), expected in cases
        ],
    )
