"""Test the Jaccard join against a brute-force all-pairs reference, using synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from offercast.llm import jaccard_join
from offercast.llm.jaccard_join import find_near_duplicates
from offercast.llm.shingles import hashed_shingles, numbered_shingles
from offercast.llm.tasks import iter_grouped_blocks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import rows


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def reference_components(texts, n, threshold):
    shingle_sets, labels = [shingles(text, n) for text in texts], list(
        range(len(texts))
    )
    min_similarity = Fraction(str(threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicates(seed):
    """Generate near-duplicate clusters of varying text length by editing words of earlier texts."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 5, 8, 12, 20, 33, 50, 75, 110, 170):
        cluster = [words(size, size)]
        for _ in range(20):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 1 + size // 25)):
                pos = rng.choice([len(variant), rng.randrange(len(variant) + 1)])
                variant[pos : pos + 1] = words(rng.randrange(999), rng.randint(0, 2))
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("shingling", [hashed_shingles, numbered_shingles])
def test_shingle_overlaps_match_reference(shingling):
    texts = [
        "",
        "a b",
        "A\x0bb\r\n",
        "a b c",
        "É b",
        "é b",
        "a\xa0b",
        "a a a a a",
        "a\0 b",
    ]
    texts += ["x" * 16 + "y" * 8, "x" * 8 + "y" * 8 + "x" * 8, "a b c d a b c"]
    actual = [set(row.tolist()) for row in shingling(pa.array(texts), 3).rows()]
    expected = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_blocks_never_split_a_group():
    keys = [[1, 1], [1], [2, 2], [2, 3, 4], [4]]
    batches = (pa.record_batch({"key": batch_keys}) for batch_keys in keys)
    actual = [block["key"].to_pylist() for block in iter_grouped_blocks(batches, "key")]
    assert actual == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]


def test_components_with_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    tokens = [f"w{n}" for n in range(23)]
    boundary_texts = [" ".join(tokens), " ".join(tokens[:20]), " ".join(tokens[4:])]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "X",
        long_text,
        long_text.upper() + " more",
        *make_near_duplicates(1),
    ]
    edge_case_rows = [(0, texts[0]), (None, long_text), (900, "a"), (900, "b")]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows])
    actual = rows(find_near_duplicates(docs, 4, 0.85))
    assert actual == [*reference_components(texts, 4, 0.85), (900, 1, 900)]
    assert actual[:3] == [(0, 20, 0), (1, 17, 0), (2, 16, 2)]


def test_components_with_small_tiles_and_hot_keys(spark, at_scale):
    texts = [*make_near_duplicates(2), *["the same again"] * 40]
    actual = find_near_duplicates(documents(spark, enumerate(texts)), tile_bytes=700)
    assert rows(actual) == reference_components(texts, 5, 0.8)


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of texts assigned to tiles in each verification round."""
    original_verify = jaccard_join._verified_links
    counts = []

    def verify_spy(tiles, *args):
        counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verified_links", verify_spy)
    return counts


def fill_template(template, positions, values):
    return " ".join(
        dict(zip(positions, values)).get(i, word) for i, word in enumerate(template)
    )


def test_templates_and_groups_just_below_threshold_scale_linearly(spark, dealt):
    template = [f"form{n}" for n in range(100)]
    base = [f"base{n}" for n in range(100)]
    texts = [fill_template(template, (20, 50, 80), [f"own{n}"] * 3) for n in range(400)]
    texts += [
        fill_template(template, (20, 50, 80), [f"own{n}", f"own{n}", "other"])
        for n in range(3)
    ]
    texts += [
        f"{fill_template(base, (30, 60), ['ab'[n % 2]] * 2)} own{n}" for n in range(400)
    ]
    actual = rows(
        find_near_duplicates(
            documents(spark, enumerate(texts)), 4, 0.85, tile_bytes=15_000
        )
    )
    assert actual == reference_components(texts, 4, 0.85)
    assert len({component for *_, component in actual}) == 402
    assert dealt[0] <= 4 * len(texts) and dealt[1] < 50


def test_finds_all_links_in_templates_with_repeated_values(spark, dealt):
    rng = random.Random(5)
    template = [f"form{n}" for n in range(90)]
    values = [" ".join(words(n, 1 + n % 3)) for n in range(60)]
    pages = [
        fill_template(template, (9, 30, 50, 70), rng.choices(values, k=4))
        for _ in range(500)
    ]
    texts = [page.rsplit(" ", rng.randrange(8))[0] for page in pages]
    actual = rows(
        find_near_duplicates(
            documents(spark, enumerate(texts)), 3, 0.8, tile_bytes=5000
        )
    )
    assert actual == reference_components(texts, 3, 0.8)
    assert 20 < len({component for *_, component in actual}) < 480


def test_large_near_duplicate_cluster_scales_linearly(spark, dealt):
    base = prose(1, 80)
    docs = documents(spark, [(n, f"{base} copy{n}") for n in range(1000)])
    assert {row[2] for row in rows(find_near_duplicates(docs, tile_bytes=20_000))} == {
        0
    }
    assert sum(dealt) <= 2 * 1000


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
