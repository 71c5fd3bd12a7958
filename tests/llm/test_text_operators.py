"""Text operators against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pillarscore.llm import benchmark_leaks, chunk_dedup, compression_rules, cutting_stock
from pillarscore.llm import edit_counts, exchange, page_diff, shingle_join, suffix_dedup, token_planes, toxicity_chain
from pillarscore.llm.tokens import word_encoder

SCHEMA = "doc_id long, text string, set string, n_removed string"


def invented_texts() -> list[tuple]:
    """Made-up rows: copies, near copies, shared passages and odd cases."""
    r = random.Random(7)
    words = ["".join(r.choice("abcdeéo") for _ in range(r.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [r.choice(words) for _ in range(n)]

    base, passage = prose(120), prose(60)
    near = [[*base[:k], "changed", *base[k + 1 :]] for k in (5, 50, 90)]
    texts = [base, base, *near, prose(80) + passage + prose(30), passage + prose(90), prose(3), prose(200)]
    rows = [(i, " ".join(t), "x", "y") for i, t in enumerate(texts)]
    odd = [(20, None, None, None), (21, "", "", ""), (22, " \n ", "x", "y"), (None, rows[0][1], "x", "y"), rows[5]]
    return rows + odd + [(30, "one two " * 300, "x", "y")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = [x.encode().lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_all_pairs(documents, empty):
    rows = invented_texts()
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = set()
    for i, r in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        want.add((r[0], len(sets[i]), min(ids)))
    got = shingle_join.near_duplicates(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert shingle_join.near_duplicates(empty).count() == 0
    kept = shingle_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, c in want if i == c}


def test_unique_ids_need_no_checksum_with_each_shingle(documents):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    # An id with a second text keeps the checksums, and links nothing new.
    more = rows.where("doc_id = 7").selectExpr("8L as doc_id", "'only one other text' as text", "set", "n_removed")

    def found(table) -> dict:
        return {(r.doc_id, r.crc): tuple(r) for r in shingle_join.near_duplicates(table).collect()}

    alone, both = found(rows), found(rows.union(more))
    assert len(alone) == rows.count() and len(both) == len(alone) + 1
    assert alone.items() <= both.items()
    frame = rows.select("doc_id", "text").toPandas()
    sizes = [
        sum(len(zlib.compress(b)) for f in shingle_join._send(4, unique)(iter([frame])) for b in f["body"])
        for unique in (True, False)
    ]
    assert sizes[0] < sizes[1]


def test_repeated_strings_match_a_scan_of_all_windows(documents, empty):
    rows = sorted(set(invented_texts()), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, want = set(), {}
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            window = raw[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        want[doc] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeated_strings(documents).drop("kept").collect()
    assert len(got) == len(invented_texts())
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_repeated_passages_go_and_new_text_stays(documents, empty):
    got = {r.doc_id: r for r in chunk_dedup.remove_repeats(documents).collect()}
    texts = {r[0]: r[1] for r in invented_texts()}
    assert got[8].text == texts[8] and got[20].text is None
    assert got[5].n_removed == 0  # a row given twice is no repeat of itself
    assert got[6].n_removed > 250  # the passage that document 5 has, too
    assert got[1].n_removed > 0.9 * len(texts[1])
    assert chunk_dedup.remove_repeats(empty).count() == 0


def test_benchmark_items_are_found_in_long_texts(spark, documents, empty):
    passage = " ".join(invented_texts()[6][1].split()[5:50])
    items = spark.createDataFrame([(1, passage), (2, "not in any text at all here"), (3, None)], "item_id long, text string")
    got = benchmark_leaks.find_leaks(documents, items).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in got} == {(5, 1), (6, 1)}
    assert 5 not in {r.doc_id for r in benchmark_leaks.drop_leaks(documents, items).collect()}
    assert benchmark_leaks.find_leaks(empty, items).count() == 0


def test_quality_measures(documents):
    rows = documents.select("doc_id", compression_rules.quality(documents["text"]).alias("q")).select("doc_id", "q.*")
    got = {r.doc_id: r for r in rows.collect()}
    assert got[8].kept and not got[20].kept and not got[30].kept
    assert (got[30].n_words, got[30].word_chars, got[30].n_repeat_words, got[30].base_failed) == (600, 1800, 600, True)


def test_fitted_bands_tell_held_out_junk_from_good_texts(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    bands = compression_rules.fitted_bands(documents, labels.where("doc_id % 2 = 0"))
    held_out = documents.join(labels.where("doc_id % 2 = 1"), "doc_id")
    judged = held_out.select("quality", compression_rules.quality(held_out["text"], bands).alias("q"))
    rows = judged.where("not q.base_failed").select("quality", "q.kept").collect()
    good, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.5 * len(junk)


def test_limits_come_from_every_good_document(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    # Made-up texts, all in one band of lengths.
    texts = [" ".join(r.choice(words) for _ in range(r.randint(40, 90))) for _ in range(6000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    labels = documents.selectExpr("doc_id", "1 as quality")
    compressor = zstandard.ZstdCompressor(level=compression_rules.ZSTD_LEVEL)
    least, middle, most = np.percentile([len(compressor.compress(t.encode())) / len(t) for t in texts], [1, 50, 99])
    low, high = middle - 1.3 * (middle - least), middle + 2.0 * (most - middle)
    limits = {start: ends for start, *ends in compression_rules.fitted_bands(documents, labels)}
    assert limits[256] == pytest.approx([low, high], abs=3e-5)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_plain_tokenizer(tokenizer, name):
    path = os.path.join(os.path.dirname(tokenizer), name)
    plain, r = Tokenizer.from_file(path), random.Random(11)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "oftext|>", "a", " word", " ", "\n", "'s", "é"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(500)]
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in word_encoder(path).encode_all(texts)] == want


def test_token_files_give_back_all_ids(documents, empty, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    rows = sorted(invented_texts(), key=lambda r: (r[0] is not None, r[0] or 0))
    start, want = 0, []
    for doc, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_planes.token_positions(documents, tokenizer).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_planes.token_positions(empty, tokenizer).count() == 0


@pytest.mark.parametrize("size", [1, 13, 4096])
def test_planes_hold_one_bit_of_every_id(size):
    ids = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    planes = token_planes.to_planes(ids, zstandard.ZstdCompressor())
    bits = [np.packbits((ids >> np.uint32(k)).astype(np.uint8) & 1).tobytes() for k in range(32)]
    assert [zstandard.ZstdDecompressor().decompress(p) for p in planes] == bits
    assert (token_planes.from_planes(planes, zstandard.ZstdDecompressor())[:size] == ids).all()


def test_packed_sequences_are_full_and_gapless(documents, tokenizer):
    rows = cutting_stock.pack(cutting_stock.pieces(documents, tokenizer, length=256), length=256).toPandas()
    assert rows["length"].sum() == rows[rows["start"] == 0]["doc_tokens"].sum()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 256
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]]


def test_packed_sequences_hold_the_token_ids(documents, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    once = [r for r in invented_texts() if r[0] not in (5, None)]  # document 5 is given twice
    want = {r[0]: [*whole.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in once}
    rows = cutting_stock.pack_documents(documents, tokenizer, length=256).toPandas()
    sequences = {s: b"".join(own["ids"]) for s, own in rows.sort_values("offset").groupby("sequence_id")}
    assert max(map(len, sequences.values())) <= 4 * 256
    texts = {}
    for r in rows.sort_values("start").itertuples():
        raw = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        assert zlib.crc32(raw) == r.ids_crc32
        if r.doc_id in want:
            texts.setdefault(int(r.doc_id), []).extend(np.frombuffer(raw, "<u4").tolist())
    assert texts == want


def test_counts_follow_edits(tokenizer):
    encoder, plain, r = word_encoder(tokenizer), Tokenizer.from_file(tokenizer), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", " word", "'s", ".", "é", "\t", "<|endoftext|>", "<|endof", "text|>"]
    for _ in range(300):
        text = "".join(r.choices(parts, k=r.randint(0, 25)))
        tree = edit_counts.TokenTree(text, lambda p: [len(i) for i in encoder.encode_all(p)])
        for _ in range(3):
            at, n, new = r.randint(0, len(text)), r.randint(0, 6), "".join(r.choices(parts, k=2))
            tree.edit(at, n, new)
            text = text[:at] + new + text[at + n :]
            assert tree.tokens[1] == len(plain.encode(text, add_special_tokens=False).ids)
        kept, chars, tokens = tree.edited()
        assert (kept, chars.sum(), tokens.sum()) == (text, len(text), tree.tokens[1])


def test_kept_trees_take_further_edits_without_encoding_texts(spark, documents, empty, tokenizer, tmp_path):
    schema = f"doc_id long, edits {edit_counts.EDITS}"
    first = {7: [(5, 3, "new\nwords, "), (0, 0, "x")], 21: [(0, 0, "no longer empty")]}
    second = {7: [(9, 4, " and more"), (700, 900, "")], 0: [(0, 10**6, "")]}
    texts = {r[0]: r[1] or "" for r in invented_texts()}
    plain, trees = Tokenizer.from_file(tokenizer), documents.withColumn("chars_read", F.lit(1))
    for step, edits in enumerate((first, second)):
        trees = edit_counts.edited_trees(trees, spark.createDataFrame(list(edits.items()), schema), tokenizer)
        trees.write.parquet(f"{tmp_path}/{step}")
        trees = spark.read.parquet(f"{tmp_path}/{step}")
        for doc, changes in edits.items():
            for at, n, new in changes:
                texts[doc] = texts[doc][:at] + new + texts[doc][at + n :]
        rows = trees.collect()
        assert len(rows) == len(invented_texts())
        assert all(r.text == texts[r.doc_id] for r in rows)
        assert all(r.n_after == len(plain.encode(r.text, add_special_tokens=False).ids) for r in rows)
        assert max(r.n_encoded for r in rows) < 100
    assert edit_counts.edited_trees(empty, spark.createDataFrame([], schema), tokenizer).count() == 0


def test_several_rows_of_edits_for_a_document_are_an_error(spark, documents, tokenizer):
    rows = [(8, [(0, 0, "new ")]), (7, [(0, 0, "new ")])]
    edits = spark.createDataFrame(rows, f"doc_id long, edits {edit_counts.EDITS}")
    got = {r.doc_id: r.n_edits for r in edit_counts.count_after_edits(documents, edits, tokenizer).collect()}
    assert (got[8], got[7], got[6]) == (1, 1, 0)
    with pytest.raises(Exception, match="several rows of edits for document"):
        edit_counts.count_after_edits(documents, edits.union(edits), tokenizer).collect()


def test_template_lines_go_and_articles_stay(spark):
    page = "<title>t</title><nav>menu</nav><div>Site slogan</div>{}<div>All rights</div><script>x</script>"
    pages = [(i, f"http://h.org/{i}", page.format(f"<p>Text&nbsp;{i} <b>x</b>y")) for i in range(4)]
    pages += [(9, None, None), (5, "http://h.org/5", page.format("<article>Site slogan</article>"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_diff.main_text(frame).collect()}
    assert got == {**{i: f"Text {i} xy" for i in range(4)}, 9: "", 5: "Site slogan"}


def test_toxic_texts_are_told_apart(spark):
    # Invented insults mark the toxic examples.
    r = random.Random(5)
    clean = [" ".join(r.choices(["tree", "house", "river", "walk", "green", "stone"], k=30)) for _ in range(200)]
    rows = [(i, t + (" vilest%s" % "abc"[i % 3] if i % 4 == 0 else "")) for i, t in enumerate(clean)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.is_toxic for r in toxicity_chain.toxicity(documents, labels).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(150, 200))


def test_markup_of_pages():
    # Made-up markup with a quote that is never closed, and names that only look like adverts.
    def texts(page: str) -> list[tuple]:
        return page_diff.page_lines(page)

    assert texts('<p data-x="q>Four</p>five<p title="a>b" id=x>six') == [(0, "Four"), (0, "five"), (0, "six")]
    names = {"share-price": "12", "search-results": "r", "share-bar": "s", "ad": "x", "comment-list": "c", "note": "n"}
    article = "".join(f'<div class="{name}">{text}</div>' for name, text in names.items())
    kept = [text for kind, text in texts(f"<article>{article}</article>") if kind == page_diff.ARTICLE]
    assert kept == ["12", "r", "n"]
    assert texts("one <b>two</b><p class='three") == [(0, "one two")]


@pytest.mark.parametrize("piece", ['<p data-x="q>Four</p>', '<p data="', "<a x='\" ", "<!x"])
def test_stray_quotes_take_linear_time(piece):
    start = time.process_time()
    page_diff.page_lines(piece * (5_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_filters_take_columns_of_any_name(spark):
    names = ["keep_id", "keep_crc", "leak_id", "leak_crc", "crc", "item", "component_id", "hash"]
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, *"abcdefgh"), (2, text, *"abcdefgh"), (3, f"before {text}x after", *"abcdefgh")]
    documents = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    distinct = shingle_join.keep_one_of_each(documents)
    assert distinct.columns == documents.columns and [r.doc_id for r in distinct.collect()] == [1]
    assert benchmark_leaks.drop_leaks(documents, benchmark).count() == 0
    assert benchmark_leaks.drop_leaks(documents, benchmark.limit(0)).columns == documents.columns


def test_the_end_of_a_text_is_judged(spark):
    r = random.Random(2)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 9))) for _ in range(300)]
    prose = " ".join(r.choice(words) for _ in range(750))[:4200]
    noise = " ".join("".join(chr(r.randint(35, 126)) for _ in range(40)) for _ in range(90))
    rows = [(1, prose), (2, prose + " " + noise), (3, prose[:4096]), (4, None)]
    bands = ((0, 0.0, 0.7),)
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", compression_rules.quality(F.col("text"), bands).alias("q"))
    chunks = {r.doc_id: (r.q.n_chunks, r.q.n_bad_chunks) for r in got.collect()}
    assert chunks == {1: (2, 0), 2: (2, 1), 3: (0, 0), 4: (0, 0)}


def test_workers_let_encoders_go_before_other_work():
    word_encoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").encode_all(["some words"])
    assert word_encoder.cache_info().currsize
    assert not list(exchange.blocks(iter([])))
    assert not word_encoder.cache_info().currsize


def test_workers_keep_their_encoder_for_the_next_task(spark, documents, tokenizer, scratch):
    def kept_encoders() -> int:
        """How many encoders the workers had; they have none afterwards."""

        def run(batches):
            from pillarscore.llm.tokens import forget_encoders, word_encoder

            size = word_encoder.cache_info().currsize
            forget_encoders()
            for batch in batches:
                yield batch.assign(id=size)

        return spark.range(0, 32, 1, 32).mapInPandas(run, "id long").agg(F.sum("id")).first()[0]

    kept_encoders()
    token_planes.write_token_files(documents, tokenizer, scratch).collect()
    assert kept_encoders()
