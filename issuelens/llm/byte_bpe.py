"""Byte-level BPE encoding and decoding as recursive queries in DuckDB.

Each task splits its texts into pieces and gives the pieces it has not met yet
to a local DuckDB. There a piece is a row of tokens, at first its bytes. A
recursive query joins all neighbouring tokens with the merge table, contracts
the leftmost pair of least rank in every piece, and goes on with the pieces
that changed. Very long pieces contract all places of that pair in one round,
which gives the same tokens in far fewer rounds. Decoding joins the tokens with
the vocabulary and aggregates the bytes in order. Texts are whole and pieces are
independent of each other, so the result is that of encoding each text by itself.

A null text is encoded as an empty one, which has no tokens. Repeated rows are
encoded alike. No rows in, no rows out."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from issuelens.llm.tables import map_rows, texts

#: The split pattern published with the vocabulary.
PIECES = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Characters beyond which a piece is encoded by itself.
LONG = 1000

ENCODE = """
WITH RECURSIVE step(piece, tokens, round) AS (
    SELECT piece, tokens, 0 FROM fresh
  UNION ALL
    SELECT s.piece,
           list_concat(s.tokens[:b.place - 1], [b.merged], s.tokens[b.place + 2:]),
           s.round + 1
    FROM step s
    JOIN (SELECT p.piece, min(m.merged::BIGINT * 1048576 + p.place) % 1048576 AS place,
                 min(m.merged::BIGINT * 1048576 + p.place) // 1048576 AS merged
          FROM (SELECT piece, unnest(tokens[:-2]) AS lhs, unnest(tokens[2:]) AS rhs,
                       unnest(range(1, len(tokens))) AS place
                FROM step WHERE len(tokens) > 1) p
          JOIN merges m ON m.lhs = p.lhs AND m.rhs = p.rhs
          GROUP BY p.piece) b ON b.piece = s.piece
)
SELECT piece, arg_max(tokens, round) AS tokens FROM step GROUP BY piece
"""

#: The same for long pieces: a round contracts every place of the least rank from
#: left to right, of overlapping ones each second, and only the latest tokens are held.
ENCODE_LONG = """
WITH RECURSIVE step(piece, tokens) USING KEY (piece) AS (
    SELECT piece, tokens FROM fresh
  UNION
    (WITH hits AS MATERIALIZED (
        SELECT piece, place, merged
        FROM (SELECT piece, place, merged,
                     row_number() OVER (PARTITION BY piece, run ORDER BY place) AS nth
              FROM (SELECT piece, place, merged,
                           place - row_number() OVER (PARTITION BY piece ORDER BY place) AS run
                    FROM (SELECT p.piece, p.place, m.merged,
                                 min(m.merged) OVER (PARTITION BY p.piece) AS least
                          FROM (SELECT piece, unnest(tokens[:-2]) AS lhs, unnest(tokens[2:]) AS rhs,
                                       unnest(range(1, len(tokens))) AS place
                                FROM step WHERE len(tokens) > 1) p
                          JOIN merges m ON m.lhs = p.lhs AND m.rhs = p.rhs)
                    WHERE merged = least))
        WHERE nth % 2 = 1
    )
    SELECT t.piece, list(coalesce(h.merged, t.token) ORDER BY t.place)
    FROM (SELECT piece, unnest(tokens) AS token, unnest(range(1, len(tokens) + 1)) AS place
          FROM step) t
    LEFT JOIN hits h ON h.piece = t.piece AND h.place = t.place
    LEFT JOIN hits e ON e.piece = t.piece AND e.place = t.place - 1
    WHERE e.place IS NULL AND t.piece IN (SELECT piece FROM hits)
    GROUP BY t.piece)
)
SELECT piece, tokens FROM step
"""

DECODE = """
SELECT piece, list(v.bytes ORDER BY t.place) AS bytes
FROM (SELECT piece, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM encoded) t
JOIN vocabulary v ON v.token = t.token
GROUP BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary stored as base64 and rank lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class PieceCoder:
    """Encodes and decodes distinct pieces of text, keeping the latest ones."""

    def __init__(self, ranks: dict[bytes, int], most_held: int = 400_000):
        self.ranks, self.most_held = ranks, most_held
        self.ids: dict[str, bytes] = {}
        self.bytes: dict[str, bytes] = {}
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", dict(zip(("lhs", "rhs", "merged"), zip(*pairs))))
        self._table("vocabulary", {"token": list(ranks.values()), "bytes": list(ranks)})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def learn(self, pieces: set[str], batch: int = 50_000) -> None:
        """Encode and decode the pieces that are not held yet."""
        if len(self.ids) > self.most_held:
            for held in (self.ids, self.bytes):
                for piece in held.keys() - pieces:
                    del held[piece]
        new = [p for p in pieces if p not in self.ids]
        parts = [[p for p in new if len(p) <= LONG]]
        parts = [parts[0][i : i + batch] for i in range(0, len(parts[0]), batch)]
        for part in parts + [[p] for p in new if len(p) > LONG]:
            tokens = []
            for piece in part:
                data = piece.encode("utf-8", "surrogatepass")
                whole = self.ranks.get(data)
                tokens.append([self.ranks[data[j : j + 1]] for j in range(len(data))] if whole is None else [whole])
            self._table("fresh", {"piece": range(len(part)), "tokens": pa.array(tokens, pa.list_(pa.int32()))})
            query = ENCODE if len(part[0]) <= LONG else ENCODE_LONG
            self.db.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {query}")
            encoded = self.db.sql("SELECT piece, tokens FROM encoded").to_arrow_table()
            lists = encoded["tokens"].combine_chunks()
            ids, ends = lists.flatten().to_numpy().astype("<u4").tobytes(), lists.offsets.to_numpy()
            for k, piece in enumerate(encoded["piece"].to_pylist()):
                self.ids[part[piece]] = ids[4 * (ends[k] - ends[0]) : 4 * (ends[k + 1] - ends[0])]
            for piece, data in self.db.execute(DECODE).fetchall():
                self.bytes[part[piece]] = b"".join(data)


@lru_cache(maxsize=1)
def piece_coder(ranks_file: str) -> PieceCoder:
    """One coder for all tasks that a worker process runs."""
    return PieceCoder(read_ranks(ranks_file))


def encode_texts(docs: DataFrame, ranks_file: str, chunk_chars: int = 4_000_000) -> DataFrame:
    """Per document: doc_id, n_tokens, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, the bytes that the ids stand for."""

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        coder, split = piece_coder(ranks_file), regex.compile(PIECES)

        def out(held: list[tuple]) -> Iterator[dict]:
            coder.learn({p for _, pieces in held for p in pieces})
            for doc_id, pieces in held:
                ids = b"".join(map(coder.ids.__getitem__, pieces))
                decoded = b"".join(map(coder.bytes.__getitem__, pieces))
                yield {"doc_id": [doc_id], "n_tokens": [len(ids) // 4], "ids": [ids], "decoded": [decoded]}

        held, size = [], 0
        for doc_id, body in docs:
            text = (body or b"").decode("utf-8", "replace")
            held.append((doc_id, split.findall(text)))
            size += len(text)
            if size >= chunk_chars:
                yield from out(held)
                held, size = [], 0
        yield from out(held)

    return map_rows(texts(docs), rows, "doc_id long, n_tokens long, ids binary, decoded binary")
