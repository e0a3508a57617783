"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from blotterflow.frames import create_local_df
from blotterflow.llm import fuzzy_lines, jobs
from blotterflow.llm.fuzzy_lines import LineDedupSettings, remove_repeated_lines
from blotterflow.llm.workspace import Workspace
from tests.compare import assert_same_rows
from tests.llm import texts


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def make_edit_chain_lines() -> list[str]:
    """Generate clusters of lines by editing earlier ones, so that near-duplicates form chains."""
    rng = random.Random(0)
    lines = [texts.generate_text(seed, 45) for seed in range(12)]
    while len(lines) < 150:
        words = rng.choice(lines).split()
        for _ in range(rng.choice([0, 1, 1, 1, 12])):
            words[rng.randrange(len(words))] = rng.choice(texts.VOCABULARY)
        lines.append(" ".join(words))
    lines += [
        "",
        "",
        " ",
        " ",
        "Ok.",
        "Ok.",
        "Ok!",
        "ha" * 10,
        "ha" * 300,
        "\U0001f600" * 9,
    ] * 2
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize(
    "banding",
    [
        LineDedupSettings(),
        LineDedupSettings(n_bands=12, band_rows=1),
        LineDedupSettings(native=False),
    ],
)
def test_keeps_one_line_per_connected_component(spark, monkeypatch, banding):
    monkeypatch.setattr("blotterflow.llm.fuzzy_lines._LINES_PER_BLOCK", 4)
    lines = make_edit_chain_lines()
    shingle_sets = list(map(shingles, lines))
    components = texts.find_connected_components(
        len(lines), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    keep_mask = [
        i == min(components[i]) or not line.strip() for i, line in enumerate(lines)
    ]
    rows, expected = [], []
    for start in range(0, len(lines), 5):
        line_ids = range(start, start + 5)
        rows.append((start, "\n".join(lines[i] for i in line_ids)))
        removed = [i - start for i in line_ids if not keep_mask[i]]
        expected.append(
            (start, "\n".join(lines[i] for i in line_ids if keep_mask[i]), 5, removed)
        )
    deduped_df = remove_repeated_lines(texts.create_documents_df(spark, rows), banding)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )


@pytest.mark.parametrize("native", [True, False])
def test_high_recall_at_threshold_with_no_false_positives(spark, native):
    pairs = [
        [f"{texts.generate_text(n, 40)} {texts.generate_text((n, k), 5)}" for k in "ab"]
        for n in range(1_500)
    ]
    similarities = {
        2 * i: jaccard(*map(shingles, pair)) for i, pair in enumerate(pairs)
    }
    rows = enumerate(line for pair in pairs for line in pair)
    deduped_df = remove_repeated_lines(
        texts.create_documents_df(spark, rows), LineDedupSettings(native=native)
    )
    matched_ids = {row.doc_id - 1 for row in deduped_df.where("text = ''").collect()}
    borderline_ids = {
        doc_id
        for doc_id, similarity in similarities.items()
        if 0.8 <= similarity < 0.83
    }
    assert len(borderline_ids) > 200
    assert len(matched_ids & borderline_ids) >= 0.98 * len(borderline_ids)
    assert min(similarities[doc_id] for doc_id in matched_ids) >= 0.8


@pytest.mark.parametrize("native", [True, False])
def test_edge_case_rows_are_unchanged_except_later_duplicate(spark, native):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    deduped_df = remove_repeated_lines(docs, LineDedupSettings(native=native))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [*texts.edge_case_texts()[:-1], (2**62, "")],
    )


def test_each_shingle_updates_a_single_bitmap_word(spark, capsys):
    lines = [texts.generate_text(0, 45), texts.generate_text(0, 45) + "!", "ha" * 300]
    lines_df = create_local_df(spark, enumerate(lines), "line_id long, line string")
    sketches_df = fuzzy_lines._compute_bitmap_sketches(lines_df, LineDedupSettings())
    sketches_df.explain()
    agg_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "HashAggregate" in node
    ]
    assert agg_nodes[-1].count("partial_bit_xor") == 1
    rows = sorted(sketches_df.collect())
    assert [row.n_shingles for row in rows] == [len(shingles(line)) for line in lines]
    assert (
        sum(((a ^ b) % 2**64).bit_count() for a, b in zip(rows[0][2:], rows[1][2:]))
        == 1
    )


@pytest.mark.parametrize(
    ("n_bands", "band_rows", "n_minima"), [(10, 4, 5), (3, 3, 3), (4, 1, 2)]
)
def test_bands_share_min_aggregates_but_bucket_by_own_signature(
    spark, capsys, n_bands, band_rows, n_minima
):
    banding = LineDedupSettings(n_bands=n_bands, band_rows=band_rows)
    lines_df = create_local_df(
        spark, enumerate(make_edit_chain_lines()), "line_id long, line string"
    )
    buckets_df = fuzzy_lines._compute_lsh_buckets(lines_df, banding)
    buckets_df.explain()
    agg_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "HashAggregate" in node
    ]
    assert agg_nodes[-1].count("partial_min") == n_minima
    hashes = dict(
        lines_df.select(
            "line_id", fuzzy_lines._shingle_hashes("line", banding)
        ).collect()
    )
    buckets = dict(buckets_df.select("line_id", "buckets").collect())

    def compute_signature(line_hashes: list[int], band: int) -> tuple[int | None, ...]:
        mask = 2**64 * band // n_bands - 2**63
        rows = (
            [h ^ mask for h in line_hashes if h % band_rows == row]
            for row in range(band_rows)
        )
        return tuple(min(row, default=None) for row in rows)

    for band in range(n_bands):
        pairs = {
            (buckets[line_id][band], compute_signature(line_hashes, band))
            for line_id, line_hashes in hashes.items()
        }
        assert [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2


def test_native_job_removes_duplicate_lines_without_python_udfs(
    spark, sample_dir, monkeypatch, capsys
):
    def explain_and_materialize(workspace, df, *args, materialize=Workspace.table):
        df.explain()
        return materialize(workspace, df, *args)

    monkeypatch.setattr(Workspace, "table", explain_and_materialize)
    deduped_df = jobs.fuzzy_line_dedup(spark, sample_dir, native=True)
    deduped_df.explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    lines = [
        line
        for row in deduped_df.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) > 1_000


def test_job_uses_no_python_udfs_by_default(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(workspace, df, *args, materialize=Workspace.table):
        df.explain()
        return materialize(workspace, df, *args)

    line = texts.generate_text(0, 45)
    rows = [(1, f"{line}\nmenu"), (2, f"menu\n{line}!\nits own line")]
    texts.create_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(Workspace, "table", explain_and_materialize)
    deduped_df = jobs.fuzzy_line_dedup(spark, str(tmp_path))
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[0], (2, "its own line")]
    )
