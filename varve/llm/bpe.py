"""Byte-pair encoding (BPE) and decoding of whole corpora with a trained vocabulary.

Merges are applied here, using a priority queue over a linked list, so a word of n symbols takes
O(n log n) steps regardless of its length. Normalisation and pre-tokenization follow the tokenizer file's
rules and are delegated to the ``tokenizers`` library and its Unicode tables.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.pieces import build_pre_tokenizer, worker_cache
from varve.llm.runtime import map_texts, lengths_to_offsets, prepare_workers

REMOVED_SYMBOL = -1


def encode_texts(
    docs: DataFrame, tokenizer_json: str, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column with the token ids of each full text, using a tokenizer from ``read_tokenizer``.

    No special tokens are added, but those already in a text are recognised. A null or empty text has no
    ids. All rows are preserved, including duplicates, and an existing ``output`` column is replaced.
    Empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.StringArray) -> pa.ListArray:
        return worker_cache(BpeEncoder, tokenizer_broadcast.value).encode(texts)

    return docs.withColumn(
        output, map_texts(docs.sparkSession, text, encode, "array<int>")
    )


def decode_ids(
    df: DataFrame, tokenizer_json: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each list of token ids, including special tokens, replacing any existing ``output`` column.

    Tokens are concatenated as raw bytes if the tokenizer has a byte-level decoder, and joined with spaces
    if it has no decoder. Null lists decode to an empty string, and null or unknown ids are skipped.
    """
    prepare_workers(df.sparkSession)
    decoder_broadcast = df.sparkSession.sparkContext.broadcast(
        BpeDecoder(tokenizer_json)
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder_broadcast.value, batches)

    return df.withColumn(output, decode(ids))


def round_trip_texts(
    docs: DataFrame, tokenizer_json: str, text: str = "text", output: str = "tokens"
) -> DataFrame:
    """Add a struct of each full text's token ``ids`` and ``decoded`` text, which shows what a model will see.

    Equivalent to ``encode_texts`` followed by ``decode_ids``, including edge cases, but each task needs one Python
    worker instead of two, and the ids are not sent back to Python for decoding.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, BpeDecoder(tokenizer_json))
    )

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        encoder_json, decode = tokenizer_broadcast.value
        ids = worker_cache(BpeEncoder, encoder_json).encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    tokens = map_texts(
        docs.sparkSession, text, encode_and_decode, "ids array<int>, decoded string"
    )
    return docs.withColumn(output, tokens)


def apply_bpe_merges(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to a word, lowest rank first, breaking ties by leftmost position.

    ``ranks`` maps each mergeable pair to its rank, and ``merged_ids`` maps each rank to the resulting symbol.
    The queue uses lazy deletion: an entry whose pair has changed since it was pushed is skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    queue = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(queue)
    # A sentinel node that never merges acts as the neighbour of both ends.
    symbols = [*symbols, REMOVED_SYMBOL]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    while queue:
        rank, left = heappop(queue)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = merged = merged_ids[rank]
        symbols[right] = REMOVED_SYMBOL
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(queue, (rank, left))
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(queue, (rank, prev_index[left]))
    return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]


class BpeEncoder:
    """Encodes pieces of text as token ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        for option in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ):
            if model.get(option):
                raise ValueError(f"the BPE option {option} is not supported")
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.results = [vocabulary[left + right] for left, right in merges]
        self.inner = {char: vocabulary[char] for char in byte_alphabet()}
        self.final = {char: vocabulary[char + word_suffix] for char in byte_alphabet()}

        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.split = build_pre_tokenizer(config)

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode(piece) for piece in pieces]

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                ids.append(self.added[part])
                continue
            for word in self.split(part):
                symbols = [*map(self.inner.get, word[:-1]), self.final[word[-1]]]
                ids += (
                    apply_bpe_merges(symbols, self.ranks, self.results)
                    if len(word) > 1
                    else symbols
                )
        return ids


class BpeDecoder:
    """Decodes lists of token ids to text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        alphabet = byte_alphabet()
        id_to_bytes = {
            token_id: (
                bytes(map(alphabet.get, token)) if decoder_type else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self.separator = b"" if decoder_type else b" "

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        tokens = self.spellings.take(pc.if_else(in_range, ids, None))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        list_offsets = valid_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, tokens.drop_null()), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(invisible_bytes)}
    return {
        chr(byte): byte for byte in range(256) if byte not in invisible_bytes
    } | remapped
