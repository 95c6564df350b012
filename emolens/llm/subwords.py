"""SentencePiece subword encoding and decoding of texts of any length.

Byte-pair pieces form a path through the text in which every two neighbours
would also stand next to each other if encoded alone, and there is only one such
path.  It is the best path in max-plus algebra, where an allowed pair weighs 0
and any other minus infinity, so a text can be searched in parallel: each chunk
of a giant document gives a matrix of the weights between the pieces that may
cover its first and its last boundary, the matrices are multiplied, and every
chunk then reads off its own pieces between the two that were chosen.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.words import portions
from emolens.session import shared_dir, table_path

MODEL_CONF = "emolens.sentencepiece.model"
MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARACTERS = 1 << 16
# No piece has a space after another character, so each such place ends a word.
WORD = re.compile(r" *[^ ]+| +")
WORD_END = re.compile(r"(?<! ) ")
# Words and pairs of pieces remembered by a worker, up to 150 MB in all.
WORDS_KEPT, PAIRS_KEPT = 300_000, 300_000
# Longer words, such as texts without spaces, aren't remembered.
LONGEST_KEPT = 64


@dataclass
class Pieces:
    """A byte-pair model, with a space where the model file writes a block sign."""

    # The model as its library reads it, but without the space that it puts before a text.
    model: bytes
    # What each piece stands for; text pieces by their text, and the 256 byte pieces.
    contents: list[bytes]
    numbers: dict[str, int]
    byte_numbers: list[int]

    def __post_init__(self):
        from sentencepiece import SentencePieceProcessor

        self.alone = SentencePieceProcessor(model_proto=self.model)
        self.remembered = lru_cache(WORDS_KEPT)(self.word_numbers)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.longest = max(map(len, self.numbers))
        self.lengths: dict[str, int] = {}
        for piece in self.numbers:
            self.lengths[piece[:3]] = max(self.lengths.get(piece[:3], 0), len(piece))

    def allowed(self, before: str, piece: str) -> bool:
        """Whether two pieces (or one, after nothing) are encoded as themselves when alone."""
        known = self.pairs.get((before, piece))
        if known is None:
            numbers = [self.numbers.get(part) for part in (before, piece) if part]
            # A character without a piece is never joined to another.
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            known = self.pairs[before, piece] = None in numbers or self.alone.encode(before + piece) == numbers
        return known

    def word_pieces(self, word: str) -> list[str]:
        """The path through one word, trying the longest piece first.

        The pieces up to any place are those of that beginning alone, so a place
        without a way on is never worth a second visit.
        """
        numbers, known = self.numbers, self.pairs.get
        path, start, end, dead = [""], 0, self.reach(word, 0), set()
        while start < len(word):
            last = path[-1]
            while end > start:
                piece = word[start:end]
                if (piece in numbers or end == start + 1) and end not in dead:
                    fits = known((last, piece))
                    if self.allowed(last, piece) if fits is None else fits:
                        break
                end -= 1
            if end > start:
                path.append(piece)
                start, end = end, self.reach(word, end)
            else:
                dead.add(start)
                start, end = start - len(path.pop()), start - 1
        return path[1:]

    def reach(self, word: str, start: int) -> int:
        """Where the longest piece with the next three characters would end."""
        return min(len(word), start + self.lengths.get(word[start : start + 3], 2))

    def word_numbers(self, word: str) -> tuple[int, ...]:
        """Piece numbers of a word; a character without a piece becomes its UTF-8 bytes."""
        pieces = [word] if word in self.numbers else self.word_pieces(word)
        found = [(self.numbers[piece],) if piece in self.numbers else [self.byte_numbers[byte] for byte in piece.encode()] for piece in pieces]
        return tuple(chain.from_iterable(found))

    def encode(self, text: str) -> list[int]:
        words = WORD.findall(text)
        if max(map(len, words), default=0) <= LONGEST_KEPT:
            return list(chain.from_iterable(map(self.remembered, words)))
        numbers = ((self.remembered if len(word) <= LONGEST_KEPT else self.word_numbers)(word) for word in words)
        return list(chain.from_iterable(numbers))

    def crossing(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Start and end of every piece that may cover the character before a boundary."""
        places = range(max(0, boundary - self.longest), boundary)
        spans = [(start, end) for start in places for end in range(boundary, min(len(text), start + self.longest) + 1)]
        return [(start, end) for start, end in spans if text[start:end] in self.numbers or end - start == 1]

    def advance(self, text: str, reached: dict[int, dict[str, np.ndarray]], start: int, stop: int) -> None:
        """Extend ``reached`` (by end and piece, the weights from each state) by all pieces that start in a range."""
        for begin in range(start, stop):
            before = reached.pop(begin, {})
            for end in range(begin + 1, min(len(text), begin + self.longest) + 1):
                piece = text[begin:end]
                if piece in self.numbers or end == begin + 1:
                    scores = [weights for last, weights in before.items() if self.allowed(last, piece)]
                    if scores:
                        reached.setdefault(end, {})[piece] = reduce(np.maximum, scores)

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Weights between the pieces that may cover the boundary ``start`` and those that may cover ``stop``.

        At ``start`` 0 nothing comes before, which is one state.
        """
        incoming, outgoing = self.crossing(text, start) or [(0, 0)], self.crossing(text, stop)
        reached: dict[int, dict[str, np.ndarray]] = {}
        for scores, (begin, end) in zip(np.where(np.eye(len(incoming)), 0.0, -np.inf), incoming):
            reached.setdefault(end, {})[text[begin:end]] = scores
        # Where a word ends every path goes on alike, so whole words between the boundaries need no search.
        ends = [end.start() for end in WORD_END.finditer(text, start, stop) if end.start() > start]
        if ends:
            self.advance(text, reached, start, ends[0])
            reached = {ends[-1]: {"": reduce(np.maximum, reached[ends[0]].values())}}
        self.advance(text, reached, ends[-1] if ends else start, stop)
        never = np.full(len(incoming), -np.inf)
        return np.array([reached.get(end, {}).get(text[begin:end], never) for begin, end in outgoing]).T


def load_pieces(path: str) -> dict:
    """The fields of :class:`Pieces` from a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.add_dummy_prefix = False
    numbers, contents, byte_numbers = {}, [], [0] * 256
    for number, piece in enumerate(model.pieces):
        contents.append(b"")
        if piece.type == piece.BYTE:
            byte_numbers[int(piece.piece[1:-1], 16)] = number
            contents[-1] = bytes([int(piece.piece[1:-1], 16)])
        elif piece.type == piece.NORMAL:
            text = piece.piece.replace("\u2581", " ")
            numbers[text] = number
            contents[-1] = text.encode()
    if model.trainer_spec.model_type != model.trainer_spec.BPE or any(re.search("[^ ] ", text) for text in numbers):
        raise ValueError(f"{path} is not a byte-pair model whose pieces end with words")
    return {"model": model.SerializeToString(), "contents": contents, "numbers": numbers, "byte_numbers": byte_numbers}


def ready(model: dict) -> Pieces:
    """The encoder of a broadcast model, kept with it for the next tasks of the same worker."""
    if "encoder" not in model:
        model["encoder"] = Pieces(**model)
    return model["encoder"]


def number_lists(rows: list[list[int]]) -> pa.ListArray:
    """Lists of numbers as an Arrow column, without a Python object for each number in between."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]))


def compose(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The max-plus product of two matrices."""
    return np.array([(row[:, None] + then).max(axis=0) for row in first])


def chosen_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the end of each chunk on the best path through all of them."""
    forward = [reached[0] for reached in accumulate(matrices, compose)]
    ahead, chosen = np.zeros(matrices[-1].shape[1]), []
    for reached, matrix in zip(reversed(forward), reversed(matrices)):
        chosen.append(int((reached + ahead).argmax()))
        ahead = (matrix + ahead).max(axis=1)
    return chosen[::-1]


def encode_texts(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id", chunk: int = CHUNK_CHARACTERS) -> DataFrame:
    """One row per input row: its id and ``pieces``, the numbers that the SentencePiece library gives as well.

    As there, a text gets a space before its first word.  Null and empty texts
    have no pieces.  A block sign (U+2581) in a text is kept by its bytes.
    ``chunk`` must exceed twice the longest piece.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[doc_id].dataType.simpleString()
    sent = spark.sparkContext.broadcast(load_pieces(path))
    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    rows = docs.select(F.col(doc_id).alias("id"), spaced.alias("text"))

    def encode(batches):
        pieces = ready(sent.value)
        for batch in portions(batches):
            found = [pieces.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), number_lists(found)], ["id", "pieces"])

    def split(batches):
        """Each text in chunks, with as many characters around as a piece across the boundary may have."""
        margin = ready(sent.value).longest
        for batch in batches:
            for row in range(len(batch)):
                content = batch.column("text")[row].as_py()
                for number, start in enumerate(range(0, len(content), chunk)):
                    stop, first = min(start + chunk, len(content)), max(0, start - margin)
                    own = [batch.column("id")[row : row + 1], batch.column("row")[row : row + 1], pa.array([content[first : stop + margin]])]
                    places = [pa.array([place], pa.int32()) for place in (number, start - first, stop - first)]
                    yield pa.RecordBatch.from_arrays(own + places, ["id", "row", "text", "chunk", "start", "stop"])

    def measure(batches):
        pieces = ready(sent.value)
        for batch in batches:
            weights = [pieces.transfer(row["text"], row["start"], row["stop"]).tolist() for row in batch.select(["text", "start", "stop"]).to_pylist()]
            columns = [batch.column("row"), batch.column("chunk"), pa.array(weights, pa.list_(pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "chunk", "weights"])

    def choose(table):
        table = table.sort_by("chunk")
        after = chosen_states([np.array(weights) for weights in table["weights"].to_pylist()])
        states = {"before": pa.array([0] + after[:-1], pa.int32()), "after": pa.array(after, pa.int32())}
        return pa.table({"row": table["row"], "chunk": table["chunk"]} | states)

    def read(batches):
        """The pieces that start in each chunk."""
        pieces = ready(sent.value)
        for batch in batches:
            found = []
            for row in batch.drop_columns(["id"]).to_pylist():
                content = row["text"]
                begin, end = (pieces.crossing(content, row["start"]) or [(0, 0)])[row["before"]]
                known = pieces.encode(content[begin:end])
                found.append(pieces.encode(content[begin : pieces.crossing(content, row["stop"])[row["after"]][1]])[len(known) :])
            columns = [batch.column("id"), batch.column("row"), batch.column("chunk"), number_lists(found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "chunk", "pieces"])

    single = rows.filter(F.length("text") <= chunk).mapInArrow(encode, f"id {kind}, pieces array<int>")
    giants = rows.filter(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    chunks = giants.mapInArrow(split, f"id {kind}, row long, text string, chunk int, start int, stop int")
    chunks = chunks.repartition("row", "chunk").checkpoint()
    weights = chunks.mapInArrow(measure, "row long, chunk int, weights array<array<double>>")
    states = weights.groupBy("row").applyInArrow(choose, "row long, chunk int, before int, after int")
    parts = chunks.join(states, ["row", "chunk"]).mapInArrow(read, f"id {kind}, row long, chunk int, pieces array<int>")
    joined = parts.groupBy("id", "row").agg(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))).alias("parts"))
    return single.unionByName(joined.select("id", F.flatten("parts.pieces").alias("pieces"))).withColumnRenamed("id", doc_id)


def decode_pieces(encoded: DataFrame, path: str, doc_id: str = "doc_id") -> DataFrame:
    """The id and ``pieces`` of each row with the ``text`` they stand for; null pieces have no text."""
    sent = encoded.sparkSession.sparkContext.broadcast(load_pieces(path)["contents"])

    def decode(batches):
        contents = sent.value
        for batch in portions(batches):
            pieces = batch.column(1)
            numbers, offsets = pieces.values.to_numpy(), pieces.offsets.to_numpy().tolist()
            rows = (map(contents.__getitem__, numbers[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:]))
            found = [b"".join(row).decode("utf-8", "replace")[1:] if known else None for row, known in zip(rows, pieces.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["id", "pieces", "text"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return encoded.select(doc_id, "pieces").mapInArrow(decode, f"`{doc_id}` {kind}, pieces array<int>, text string")


def model_path(spark: SparkSession) -> str:
    """The session setting ``emolens.sentencepiece.model``, else the model in the folder that TOKENIZER_DIR names."""
    return spark.conf.get(MODEL_CONF, None) or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subword pieces of every document, and the text decoded from them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return decode_pieces(encode_texts(docs, model_path(spark)), model_path(spark))
