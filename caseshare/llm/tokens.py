"""Counting the tokens of texts by greedy longest match over a fixed vocabulary.

The count needs no token strings: a trie over the vocabulary's bytes is read once from
left to right. Where no longer match exists, a precomputed failure link leads to the trie
node of the bytes not yet covered, and a precomputed number says how many tokens were
completed on the way, so the time is linear in the text, however long a word is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the runs that tokens never cross: contractions, words and numbers
# with the space before them, other symbols, white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_RUNS = 500_000   # counts of frequent runs that a worker remembers
CACHED_BYTES = 64       # longer runs are counted anew each time


class TokenCounter:
    """Counts greedy longest-match tokens of byte strings.

    The vocabulary must hold every single byte, so that any text can be covered.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        step: dict[int, int] = {}      # node * 256 + byte -> node
        parents, whole = [(0, 0)], [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                below = step.get(node << 8 | byte)
                if below is None:
                    below = step[node << 8 | byte] = len(parents)
                    parents.append((node, byte))
                    whole.append(False)
                node = below
            whole[node] = bool(token)
        if not all(b in step and whole[step[b]] for b in range(256)):
            raise ValueError("the vocabulary lacks some single bytes")
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        fail, done = [0] * len(parents), [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if whole[node]:
                done[node] = 1
                continue
            above, byte = parents[node]
            at, popped = fail[above], done[above]
            while (at << 8 | byte) not in step:
                popped += done[at]
                at = fail[at]
            fail[node], done[node] = step[at << 8 | byte], popped
        self.step, self.fail, self.done = step, fail, done

    def count(self, run: bytes) -> int:
        """Number of tokens that cover ``run``."""
        step, fail, done = self.step, self.fail, self.done
        node = tokens = 0
        for byte in run:
            while (below := step.get(node << 8 | byte)) is None:
                tokens += done[node]
                node = fail[node]
            node = below
        while node:
            tokens += done[node]
            node = fail[node]
        return tokens


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Per document: doc_id, n_tokens, n_runs (words, numbers and gaps) and n_bytes.

    Null and empty texts have no tokens. The vocabulary's automaton, a few megabytes
    whatever the size of the corpus, goes to every task.
    """
    counter = TokenCounter(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, of = regex.compile(PRETOKENS).findall, counter.count
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs = find(text or "")
                total = 0
                for run in runs:
                    tokens = known.get(run)
                    if tokens is None:
                        tokens = of(run.encode())
                        if len(run) <= CACHED_BYTES:
                            if len(known) >= CACHED_RUNS:
                                known.clear()
                            known[run] = tokens
                    total += tokens
                rows.append((total, len(runs), len((text or "").encode())))
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | dict(zip(("n_tokens", "n_runs", "n_bytes"), zip(*rows))))

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {key}, n_tokens bigint, n_runs bigint, n_bytes bigint")


def default_vocabulary_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
