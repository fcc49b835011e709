"""How the tokens of two tokenizers line up over the same texts.

One tokenizer is a byte-level BPE (its tokens are called a), the other a
SentencePiece model with byte fallback (b). Both cut the same bytes, so two tokens
are linked where their bytes overlap, and a text falls into groups wherever
tokens of both end together.

Neither tokenizer joins the end of a word to the space behind it. A text is
therefore cut before such spaces, and every distinct word of a batch is encoded
and aligned once. The alignment works on whole Arrow columns: token lists are
flattened, running sums of token sizes give the byte at which each token ends, a
hash join on these ends finds the shared ones, and grouped counts of linked ids
leave the task as partial sums, which Spark adds up.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep.llm.tables import BROADCAST_ROWS
from halfstep.llm.texts import slices
from halfstep.session import materialize

#: Bytes of text aligned at once; more text repeats more of its words.
SLICE_BYTES = 1 << 20
#: How byte-level BPE cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 200
#: Encoded ahead of a word that is encoded alone, so that no space is added to it.
GUARD = "a"


class Files(NamedTuple):
    """The contents of both tokenizers' files (a few MB); they travel to the tasks with the code."""

    byte_level: bytes
    pieces: bytes


class Encoders(NamedTuple):
    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array


class Encoded(NamedTuple):
    """Tokens of several words: ids, and for each word its first one (and the total)."""

    ids: np.ndarray
    first: np.ndarray


def tokenizer_files(byte_level: str | None = None, pieces: str | None = None) -> Files:
    """Reads a tokenizer.json of a byte-level BPE and a SentencePiece model.

    By default byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    def content(path: str | None, name: str) -> bytes:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return Files(content(byte_level, "byte_bpe_50k.json"), content(pieces, "piece_bpe_32k.model"))


def byte_level_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens of a byte-level BPE as bytes, with their ids; special tokens are left out.

    The ids must follow the order of merges, as they do where merges were
    numbered as they were learned.
    """
    described = json.loads(file)
    # Printable bytes stand for themselves, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"] for token in described["added_tokens"]}
    vocabulary = described["model"]["vocab"]
    merged = [vocabulary["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")] for merge in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this byte-level BPE don't follow its merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=2)
def encoders(files: Files) -> Encoders:
    ranks = byte_level_ranks(files.byte_level)
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        by_id[i] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if any(" " in piece.lstrip("▁").replace("▁", " ") for piece in pieces):
        raise ValueError("this SentencePiece model has pieces that go on behind the end of a word")
    b_bytes = [bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    return Encoders(tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), b, pa.array(by_id, pa.large_binary()), pa.array(b_bytes, pa.large_binary()))


def ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends with byte ``at`` surely is no white space.

    True for visible ASCII and for alphabets whose code range has no spaces.
    """
    last, second, third = data[at], data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    return ((last > 32) & (last < 127)) | ((last >= 128) & (((second >= 0xC3) & (second <= 0xDF)) | ((second < 0xC0) & (third >= 0xE4) & (third <= 0xED))))


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column that begins at its buffers' start."""
    _, offsets, data = words.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[:len(words) + 1]


def _joined(ids: np.ndarray, tokens: pa.Array) -> bytes:
    return b"".join(tokens.take(pa.array(ids)).to_pylist()) if len(ids) < 64 else _buffers(tokens.take(pa.array(ids)))[0].tobytes()


def encoded(words: pa.Array, enc: Encoders) -> tuple[Encoded, Encoded, np.ndarray]:
    """Tokens a and b of each word, and whether their bytes give the word again; others have no tokens."""
    data, offsets = _buffers(words)
    alone = ~ends_word(data, offsets[1:] - 1) | pc.match_substring(words, "▁").to_numpy(zero_copy_only=False)
    parts, counts = ([], []), np.zeros((2, len(words)), np.int64)
    good = np.ones(len(words), bool)
    together = words.filter(pa.array(~alone))
    if len(together):
        text, ends = _buffers(together)
        text = text[:ends[-1]].tobytes()
        # The piece model adds the first space itself, and is quickest on some hundred words at a time.
        cuts = np.append(ends[:-1:WORDS_AT_ONCE], ends[-1]).tolist()
        pieces = enc.b.encode([text[i + 1:j].decode() for i, j in zip(cuts, cuts[1:])], num_threads=1)
        both = enc.a.encode_to_numpy(text.decode(), disallowed_special=()).astype(np.int64), np.fromiter(chain.from_iterable(pieces), np.int64)
        if all(_joined(ids, tokens) == text for ids, tokens in zip(both, (enc.a_bytes, enc.b_bytes))):
            for k, (ids, tokens) in enumerate(zip(both, (enc.a_bytes, enc.b_bytes))):
                sizes = pc.binary_length(tokens).to_numpy()[ids]
                counts[k, ~alone] = np.diff(np.searchsorted(np.cumsum(sizes), ends, side="right"))
                parts[k].append(ids)
        else:
            alone[:] = True
    guard = len(enc.b.encode(GUARD))
    rest = np.flatnonzero(alone)
    for i, word in zip(rest, words.take(pa.array(rest)).to_pylist()):
        both = enc.a.encode_ordinary(word.decode()), enc.b.encode(GUARD + word.decode())[guard:]
        good[i] = all(_joined(np.array(ids, np.int64), tokens) == word for ids, tokens in zip(both, (enc.a_bytes, enc.b_bytes)))
        if good[i]:
            for k, ids in enumerate(both):
                parts[k].append(np.array(ids, np.int64))
                counts[k, i] = len(ids)
    order = np.concatenate((np.flatnonzero(~alone), rest))
    out = []
    for k in range(2):
        # Words encoded alone come last; put all back in their order.
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts[k, order])))), pa.array(np.concatenate(parts[k]) if parts[k] else order[:0]))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        lists = lists.take(pa.array(place))
        out.append(Encoded(pc.list_flatten(lists).to_numpy(), np.concatenate(([0], np.cumsum(counts[k])))))
    return out[0], out[1], good


class Aligned(NamedTuple):
    """Of several words: links as pairs of ids with the first link of each word, groups as text and their number by word."""

    pairs: pa.Array
    first: np.ndarray
    groups: pa.Array
    n_groups: np.ndarray


def aligned_words(a: Encoded, b: Encoded, enc: Encoders) -> Aligned:
    """Links and groups within each word. Both lists of tokens give the same bytes for each word."""
    sides = []
    for side, tokens, name in ((a, enc.a_bytes, "a"), (b, enc.b_bytes, "b")):
        lists = pa.LargeListArray.from_arrays(pa.array(side.first), pa.array(side.ids))
        ids = pc.list_flatten(lists)
        sides.append(pa.table({"end": pc.cumulative_sum(pc.take(pc.binary_length(tokens), ids)), name: pa.array(np.arange(len(ids))), f"word_{name}": pc.list_parent_indices(lists)}))
    ends = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    shared = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    # Between two ends lies one token of each kind: the next one to end.
    at_a, at_b = (pc.fill_null_backward(ends[name]).to_numpy() for name in "ab")
    pairs = pa.array((a.ids[at_a] << 32) | b.ids[at_b])
    word = pc.fill_null_backward(ends["word_a"]).to_numpy()
    last = ends.filter(shared)
    written = []
    for side, name in ((a, "a"), (b, "b")):
        cuts = np.concatenate(([0], last[name].to_numpy() + 1))
        written.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(side.ids).cast(pa.string())), ","))
    words = np.arange(len(a.first))
    by_word = np.searchsorted(last["word_a"].to_numpy(), words)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(by_word.astype(np.int32)), pc.binary_join_element_wise(*written, "|")), ";")
    return Aligned(pairs, np.searchsorted(word, words), groups, np.diff(by_word))


def _align(batches, files: Files, slice_bytes: int):
    enc = encoders(files)
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), texts, pa.scalar(b" ", pa.large_binary())))
        for part in slices(texts, slice_bytes):
            n = part.stop - part.start
            space = np.flatnonzero(part.data == 32)
            begins = np.zeros(len(part.data) + 1, bool)
            begins[space[ends_word(part.data, np.maximum(space - 1, 0)) & (space > 0)]] = True
            begins[part.offsets] = True
            starts = np.flatnonzero(begins[:-1])
            words = _binary(part.data, np.append(starts, len(part.data))).dictionary_encode()
            which = words.indices.to_numpy()
            a, b, good = encoded(words.dictionary, enc)
            # A text with a word that doesn't read back has no tokens.
            text_of = np.repeat(np.arange(n), np.diff(np.searchsorted(starts, part.offsets)))
            fine = np.ones(n, bool)
            fine[text_of[~good[which]]] = False
            which, text_of = which[fine[text_of]], text_of[fine[text_of]]
            first = np.searchsorted(text_of, np.arange(n + 1))
            found = aligned_words(a, b, enc)
            total = lambda by_word: np.diff(np.concatenate(([0], np.cumsum(by_word[which])))[first])
            links = pc.list_flatten(pa.LargeListArray.from_arrays(pa.array(found.first), found.pairs).take(pa.array(which)))
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), found.groups.take(pa.array(which))), ";")
            times = np.bincount(which, minlength=len(good))
            counts = pa.table({"pair": found.pairs, "times": np.repeat(times, np.diff(found.first))}).group_by("pair", use_threads=False).aggregate([("times", "sum")])
            counts = counts.filter(pc.greater(counts["times_sum"], 0)).combine_chunks()
            counted = pa.StructArray.from_arrays([counts["pair"].combine_chunks(), counts["times_sum"].combine_chunks()], ["pair", "times"])
            n_links = np.concatenate(([0], np.cumsum(total(np.diff(found.first)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(part.start, n), pa.array(total(np.diff(a.first))), pa.array(total(np.diff(b.first))),
                 pa.array(total(found.n_groups)), groups, pa.ListArray.from_arrays(pa.array(n_links.astype(np.int32)), links),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.full(n, len(counted))).astype(np.int32)), counted)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links", "counts"])
            row += n


def aligned(docs: DataFrame, files: Files, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Aligned tokens of each row of (doc_id, text), other columns unread.

    Texts are encoded with a space before them and without special tokens.
    ``row`` numbers the rows. ``groups`` lists the groups of ids in order, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds each link between tokens as a * 2^32 +
    b. ``counts`` (pair, times) are partial counts of linked ids: their sums over
    all rows are those of the table.

    Texts that are null or empty, or that one tokenizer doesn't give back exactly,
    have no tokens. Repeated rows count each; an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _align(batches, files, slice_bytes),
        "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, counts array<struct<pair: long, times: long>>")


def link_counts(found: DataFrame) -> DataFrame:
    """Per pair of linked ids: how many links hold it, and whether no other pair of its b has more.

    There are at most as many pairs with one b as there are tokens a.
    """
    counts = found.select(F.inline("counts")).groupBy("pair").agg(F.sum("times").alias("times"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.select("pair", "times", (F.col("times") == F.max("times").over(same_b)).alias("best"))


def alignment_report(spark: SparkSession, docs: DataFrame, files: Files, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per row of ``docs``: its tokens, groups and links, and how common its links are in the whole table.

    ``n_best`` counts links whose ids are linked at least as often as any other
    with the same b, ``count_sum`` adds up how often the ids of each link are
    linked. Up to ``broadcast_rows`` pairs of ids are sent to every task; more are
    joined by a shuffle of each row's distinct pairs.
    """
    found = aligned(docs, files).withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    found = materialize(found, spark, "aligned")
    counts = materialize(link_counts(found), spark, "link_counts")
    links = found.select("row", F.explode("links").alias("pair"))
    if counts.count() <= broadcast_rows:
        links, counts = links.withColumn("n", F.lit(1)), F.broadcast(counts)
    else:
        links = links.groupBy("row", "pair").agg(F.count("*").alias("n"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return found.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *zero, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report on all documents, with the tokenizers in the folder that TOKENIZER_DIR names."""
    return alignment_report(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_files())
