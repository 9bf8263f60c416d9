"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words.

The encoding of a string is the encoding of a shorter prefix plus one last token. That token is
unique: it is the suffix of the string that would not merge with the preceding prefix's last token.
Each trie node therefore stores a single token as its state, and words with a common prefix reuse
that prefix's states.

Spark range-partitions and sorts the corpus's distinct words, so each task traverses whole subtrees.
The encodings of the most common words are precomputed and broadcast, and each task encodes the
remaining words with a local trie.
"""

import json
import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2

from laplake.functions.columns import ColumnOrName
from laplake.llm.arrays import (
    Ragged,
    to_contiguous,
    hash_rows,
    to_list_array,
    find_in_sorted,
    row_sums,
    to_struct_array,
)
from laplake.llm.documents import (
    rebatch_by_text_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from laplake.llm.pretokenizer import BYTE_CHARS, SPECIAL_TOKEN_MARKER, Pretokenizer
from laplake.sources import files
from laplake.sources.scratch import materialize, scratch_scope

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_PRECOMPUTED_WORDS = 500_000
_MAX_PRECOMPUTED_WORD_LENGTH = 32
_BATCH_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 300_000
_NO_MERGE_RANK = 1 << 62


class Tokenizer:
    """A byte-level BPE tokenizer, built from a config in the `tokenizers` library's JSON format."""

    def __init__(self, config: dict):
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"only BPE without {', '.join(unsupported)} is supported")
        decoder = (config["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} isn't supported")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.pretokenizer = Pretokenizer(config)
        self.trie = WordTrie(model, special_tokens)
        self.decoder = Decoder(model["vocab"], special_tokens, to_bytes=bool(decoder))


class Decoder:
    """Decodes token ids to text: byte-level if `to_bytes` is set, else as space-joined tokens."""

    def __init__(
        self, vocab: dict[str, int], special_tokens: dict[str, int], to_bytes: bool
    ):
        self.to_bytes = to_bytes
        token_to_bytes = Pretokenizer.to_bytes if to_bytes else str.encode
        bytes_by_id = {id_: token_to_bytes(token) for token, id_ in vocab.items()}
        bytes_by_id |= {id_: token.encode() for token, id_ in special_tokens.items()}
        self.spellings = pa.array(
            [bytes_by_id.get(id_) for id_ in range(max(bytes_by_id) + 1)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        rows = Ragged.from_lengths(
            ids, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        rows = rows.where(tokens.is_valid().to_numpy(zero_copy_only=False))
        tokens = to_list_array(tokens.drop_null(), rows.offsets)
        if not self.to_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class WordTrie:
    """Encodes words by propagating last-token states down their trie."""

    def __init__(self, model: dict, special_tokens: dict[str, int]):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        self.specials = {
            SPECIAL_TOKEN_MARKER + token.encode(): id_
            for token, id_ in special_tokens.items()
        }
        self.inner = {bytes([b]): vocab[char] for b, char in enumerate(BYTE_CHARS)}
        end_of_word = {
            bytes([b]): vocab[char + suffix] for b, char in enumerate(BYTE_CHARS)
        }
        self.final = end_of_word if suffix else self.inner

        self.ranks, self.made_at, self.parts = {}, [-1] * self.size, {}
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (vocab[part] for part in (*pair, "".join(pair)))
            if token in self.parts:
                raise ValueError("every token must come from a single merge")
            self.ranks[left * self.size + right] = self.made_at[token] = rank
            self.parts[token] = left, right

        # A token is unreachable, and so skipped, if encoding its own bytes wouldn't produce it.
        reachable = {
            id_: (b, table)
            for table in (self.inner, self.final)
            for b, id_ in table.items()
        }
        for token, (left, right) in self.parts.items():
            if max(self.made_at[left], self.made_at[right]) > self.made_at[token]:
                raise ValueError("a merge must come after those that make its parts")
            if (
                left in reachable
                and right in reachable
                and self._apart(left, right, self.made_at[token])
            ):
                token_bytes, table = reachable[token] = (
                    reachable[left][0] + reachable[right][0],
                    reachable[right][1],
                )
                table[token_bytes] = token
        self._known_pairs = {}

    def encode(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. Words must be distinct, non-empty byte strings."""
        order = pc.sort_indices(words).to_numpy()
        ids, lengths = [], []
        for tokens in self._walk(words.take(order).to_numpy(zero_copy_only=False)):
            ids += tokens
            lengths.append(len(tokens))
        encodings = Ragged.from_lengths(
            np.array(ids, np.int32), np.array(lengths, np.int64)
        )
        return encodings.take(np.argsort(order))

    def _walk(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each word, reusing the states of shared prefixes.

        Sorted words traverse the trie in depth-first order, so only the current path is stored.
        `states[n]` is the last token of the path's first n bytes, and `starts[n]` is its offset.
        """
        path, states, starts = b"", [None], [0]
        for word in words:
            if word in self.specials:
                yield [self.specials[word]]
                continue
            prefix, depth = word[:-1], 0
            for prefix_byte, path_byte in zip(prefix, path, strict=False):
                if prefix_byte != path_byte:
                    break
                depth += 1
            del states[depth + 1 :], starts[depth + 1 :]
            for end in range(depth + 1, len(word)):
                token, start = self._last_token(word, end, self.inner, states)
                states.append(token)
                starts.append(start)
            path = prefix

            token, start = self._last_token(word, len(word), self.final, states)
            tokens = [token]
            while start:
                tokens.append(states[start])
                start = starts[start]
            yield tokens[::-1]

    def _last_token(
        self, word: bytes, end: int, vocab: dict, states: list
    ) -> tuple[int, int]:
        cache, vocab_size = self._known_pairs, self.size
        for start in range(end - 1, 0, -1):
            token = vocab.get(word[start:end])
            if token is not None:
                pair = states[start] * vocab_size + token
                is_boundary = cache.get(pair)
                if is_boundary is None:
                    if len(cache) >= _PAIR_CACHE_SIZE:
                        cache.clear()
                    is_boundary = cache[pair] = self._apart(
                        states[start], token, _NO_MERGE_RANK
                    )
                if is_boundary:
                    return token, start
        return vocab[word[:end]], 0

    def _apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked before `rank_limit` crosses the boundary of two tokens.

        The tokens' merges are undone in reverse order. At each step, the pair at the boundary must
        not merge before either side is consumed by its own merge. Ties go to the leftmost pair.
        """
        while self.ranks.get(left * self.size + right, _NO_MERGE_RANK) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.parts[left][1]
            elif self.made_at[right] >= 0:
                rank_limit = self.made_at[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False


class Encoder:
    """Encodes texts using a lookup table of precomputed word encodings (`word`, `ids`)."""

    def __init__(self, tokenizer: Tokenizer, precomputed: pa.Table):
        self.pretokenizer = tokenizer.pretokenizer
        self.trie = tokenizer.trie
        hashes = hash_rows(Ragged.from_binary(precomputed["word"]))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.words = to_contiguous(precomputed["word"]).take(order)
        self.ids = Ragged.from_lists(to_contiguous(precomputed["ids"]).take(order))

    def encode(self, texts: pa.Array) -> pa.Array:
        encodings, word_indices = self._words(texts)
        ids = encodings.take(word_indices.values)
        return Ragged(ids.values, ids.offsets[word_indices.offsets]).to_lists()

    def count(self, texts: pa.Array) -> pa.Array:
        encodings, word_indices = self._words(texts)
        return pa.array(
            row_sums(encodings.lengths[word_indices.values], word_indices.offsets)
        )

    def _words(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the encodings of the distinct words, and each text as a row of word indices."""
        words, word_indices = self.pretokenizer.split(texts)
        hits, positions = find_in_sorted(
            hash_rows(Ragged.from_binary(words)), self.hashes
        )
        is_match = pc.equal(words.take(hits), self.words.take(positions)).to_numpy(
            zero_copy_only=False
        )
        hits, misses = hits[is_match], np.delete(np.arange(len(words)), hits[is_match])
        parts = self.ids.take(positions[is_match]), self.trie.encode(words.take(misses))
        encodings = Ragged.from_lengths(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )
        return encodings.take(np.argsort(np.concatenate([hits, misses]))), word_indices


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local path or any URL that Spark can read.

    Defaults to `word_bpe_49k.json` in the directory set by the `TOKENIZER_DIR` env variable.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    url = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return Tokenizer(json.loads(files.read_required(spark, url)))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, shared_words: int = MAX_PRECOMPUTED_WORDS
) -> DataFrame:
    """Add `ids`, the token ids of the full text, with no extra tokens, truncation or padding.

    Special token strings in the text map to their ids. Null or empty text yields an empty array.
    At most `shared_words` word encodings are broadcast. Setting it to 0 saves a pass over the
    documents but repeats work in every task; the ids are the same either way.
    Empty input yields empty output, and an existing `ids` column is overwritten.
    """
    encoder = _build_encoder(docs, tokenizer, shared_words)
    ids = apply_arrow_udf(
        encoder.encode, "array<int>", text_or_empty(), piece_bytes=_BATCH_BYTES
    )
    return docs.withColumn("ids", ids)


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, shared_words: int = MAX_PRECOMPUTED_WORDS
) -> DataFrame:
    """Add `ids` as `encode` does, and `decoded`, the text decoded from those ids.

    This uses one Python worker per task, whereas chaining `encode` and `decode` would use two.
    """
    encoder = _build_encoder(docs, tokenizer, shared_words)
    decoder = tokenizer.decoder

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return to_struct_array(ids=ids, decoded=decoder.decode(ids))

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        apply_arrow_udf(round_trip, schema, text_or_empty(), piece_bytes=_BATCH_BYTES),
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, shared_words: int = MAX_PRECOMPUTED_WORDS
) -> DataFrame:
    """Add `n_tokens`, the number of ids that `encode` would return, without materializing them."""
    encoder = _build_encoder(docs, tokenizer, shared_words)
    count = apply_arrow_udf(
        encoder.count, "long", text_or_empty(), piece_bytes=_BATCH_BYTES
    )
    return docs.withColumn("n_tokens", count)


def decode(ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens.

    If the tokenizer has no decoder, the raw tokens are joined with spaces. Null and unknown ids
    are skipped, and a null array decodes to an empty string.
    """
    return apply_arrow_udf(tokenizer.decoder.decode, "string", ids)


def _build_encoder(docs: DataFrame, tokenizer: Tokenizer, shared_words: int) -> Encoder:
    """Build an encoder with precomputed encodings for the corpus's most common words."""
    pretokenizer = tokenizer.pretokenizer
    trie = tokenizer.trie

    def count_chunks_per_word(batches):
        for batch in batches:
            chunks = rebatch_by_text_size([batch], _BATCH_BYTES)
            words = [pretokenizer.split(chunk["text"])[0] for chunk in chunks]
            counts = pc.value_counts(pa.chunked_array(words, pa.binary()))
            yield pa.record_batch(counts.flatten(), ["word", "spread"])

    def encode_words(words: pa.Array) -> pa.Array:
        return trie.encode(words).to_lists()

    if not shared_words:
        empty = pa.array([], pa.binary())
        return Encoder(tokenizer, pa.table({"word": empty, "ids": encode_words(empty)}))
    with scratch_scope():
        words = materialize(
            docs.select(text_or_empty())
            .mapInArrow(count_chunks_per_word, "word binary, spread long")
            .where(length("word") <= _MAX_PRECOMPUTED_WORD_LENGTH)
            .groupBy("word")
            .agg(floor(8 * log2(F.sum("spread"))).alias("level"))
            .where("level > 0")
        )
        histogram = sorted(words.groupBy("level").count().collect(), reverse=True)
        cutoff = bisect_right(
            list(accumulate(count for _, count in histogram)), shared_words
        )
        top_words = words.where(
            col("level").isin([level for level, _ in histogram[:cutoff]])
        )
        sorted_words = top_words.repartitionByRange("word").sortWithinPartitions("word")
        precomputed = sorted_words.select(
            "word", apply_arrow_udf(encode_words, "array<int>", "word").alias("ids")
        )
        return Encoder(tokenizer, precomputed.toArrow())
