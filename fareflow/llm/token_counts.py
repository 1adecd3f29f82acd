"""Exact BPE token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token, and removing that token leaves the encoding
of a shorter prefix. So one pass over a word finds, for each prefix, its last token (the
longest one that the vocabulary's merges leave standing next to the token before it) and its
count, one more than that of the shorter prefix. Sums over the words then answer how many
tokens any prefix of a text has and where a token budget ends, without encoding anything again.
"""

import json
import os
import unicodedata
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.byte_bpe import byte_characters
from fareflow.llm.columns import Cache, read, score_columns

# Words and token pairs remembered per task.
CACHED_WORDS = 500_000
CACHED_PAIRS = 1_000_000


class PrefixCounter:
    """Token counts for a ``tokenizers`` BPE file with word ends, lower case, and white space
    dropped. Special strings inside a text count as one token each."""

    def __init__(self, definition: str):
        import ahocorasick
        import regex
        spec = json.loads(definition)
        end = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {tuple(m): i for i, m in enumerate(merges)}
        self.end = end
        self.inner = ahocorasick.Automaton()  # finds all tokens that end at a place, longest first
        for token in vocab:
            if not token.endswith(end):
                self.inner.add_word(token, token)
        self.inner.make_automaton()
        self.last = {t[:-len(end)]: t for t in vocab if t.endswith(end)}
        self.longest = max(map(len, self.last))
        pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words, self.word_texts = pattern.finditer, pattern.findall
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None
        self.shown = byte_characters()
        self.stands = Cache(self._stands, CACHED_PAIRS)
        self.word_counts = Cache(self._word_count, CACHED_WORDS)
        self.piece_counts = Cache(self._piece_count, CACHED_WORDS)

    def normalise(self, text: str) -> str:
        """Composed characters in lower case; each character is lowered on its own."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _stands(self, pair: tuple[str, str]) -> bool:
        """Whether the merges keep two tokens apart when they meet."""
        left, right = pair
        ended = right.endswith(self.end)
        parts = list(left + (right[:-len(self.end)] if ended else right))
        if ended:
            parts[-1] += self.end
        never = len(self.merges)
        ranks = [self.merges.get(p, never) for p in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.merges.get((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = self.merges.get((parts[at], parts[at + 1]), never)
        return parts == [left, right]

    def _prefixes(self, shown: str) -> tuple[list[str], list[int]]:
        """Last token and token count of each prefix of an unfinished word, the empty one first."""
        last, counts, stands = [""], [0], self.stands
        for at, token in self.inner.iter(shown):
            if at + 1 == len(last):  # not found yet
                start = at + 1 - len(token)
                if not start or stands[last[start], token]:
                    last.append(token)
                    counts.append(counts[start] + 1)
        return last, counts

    def _ended(self, shown: str, at: int, last: list, counts: list) -> int:
        """Tokens of the first ``at`` characters as a word of its own."""
        for start in range(max(0, at - self.longest), at):
            token = self.last.get(shown[start:at])
            if token and (not start or self.stands[last[start], token]):
                return counts[start] + 1
        raise ValueError(f"no token ends at {at} of {shown!r}")

    def _bytes(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(self.shown)

    def _word_count(self, word: str) -> int:
        """Tokens of one normalised word."""
        shown = self._bytes(word)
        return self._ended(shown, len(shown), *self._prefixes(shown[:-1]))

    def word_prefix_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a normalised word, each taken as a text of its own."""
        shown = self._bytes(word)
        last, counts = self._prefixes(shown)
        out, at = [], 0
        for i, character in enumerate(word, 1):
            at += len(character.encode())
            if i == 2 and len(word) == 3 and word[0] == "'" and word[1:].isalpha():
                # Half a contraction is an apostrophe and a letter, two words.
                out.append(self.word_counts["'"] + self.word_counts[word[1]])
            else:
                out.append(self._ended(shown, at, last, counts))
        return out

    def _piece_count(self, piece: str) -> int:
        """Tokens of what stands between two spaces."""
        word, mark = (piece[:-1], piece[-1]) if piece[-1:] in (".", ",") else (piece, "")
        if word.isascii() and word.isalpha():
            return self.word_counts[word] + (self.word_counts[mark] if mark else 0)
        return sum(map(self.word_counts.__getitem__, self.word_texts(piece)))

    def _stretches(self, text: str):
        """Ordinary stretches (normalised) and special strings in turn."""
        parts = self.special.split(text) if self.special else [text]
        for i, part in enumerate(parts):
            yield (part, True) if i % 2 else (self.normalise(part), False)

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of every prefix of the normalised text, the empty one first. Inside a special
        string the count stays at that of the text before it until the string is complete."""
        totals = [0]
        for part, special in self._stretches(text):
            if special:
                totals += [totals[-1]] * (len(part) - 1) + [totals[-1] + 1]
                continue
            done, start = totals[-1], len(totals)
            for word in self.words(part):
                totals += [done] * (start + word.start() - len(totals))
                totals += [done + n for n in self.word_prefix_counts(word[0])]
                done = totals[-1]
            totals += [done] * (start + len(part) - len(totals))
        return totals

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of a text, and the length of the longest prefix of the normalised text with at most
        ``budget`` tokens. Both come from the running totals at spaces; counts inside a word are
        looked up for the one word that passes the budget."""
        total = before = 0
        fits = None
        for part, special in self._stretches(text):
            pieces = [] if special else part.split(" ")
            counts = [1] if special else list(map(self.piece_counts.__getitem__, pieces))
            after = total + sum(counts)
            if fits is None and after > budget:
                if special:
                    fits = before + len(part) - 1
                else:
                    totals = list(accumulate(counts, initial=total))
                    full = bisect_right(totals, budget) - 1
                    fits = (before + sum(map(len, pieces[:full])) + full
                            + self._fitting(pieces[full], budget - totals[full]))
            total, before = after, before + len(part)
        return total, before if fits is None else fits

    def _fitting(self, piece: str, budget: int) -> int:
        for word in self.words(piece):
            n = self.word_counts[word[0]]
            if n > budget:
                inside = enumerate(self.word_prefix_counts(word[0]), 1)
                return word.start() + max((i for i, c in inside if c <= budget), default=0)
            budget -= n
        return len(piece)


def count_tokens(df: DataFrame, tokenizer: str, budget: int, text: str = "text") -> DataFrame:
    """``df`` without its text column, with ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more than ``budget`` tokens) and ``fitting_chars`` (length of the longest prefix of the
    normalised text within the budget).

    ``tokenizer`` is a definition file that the driver can read. Null texts count as empty: no
    bytes, no tokens. Rows are handled one by one, so repeated rows give repeated results;
    input columns called like the new ones are replaced.
    """
    with open(tokenizer, encoding="utf-8") as lines:
        definition = lines.read()

    def setup():
        counter = PrefixCounter(definition)

        def compute(texts):
            rows = []
            for t in texts.to_pylist():
                n, fits = counter.measure(t or "", budget)
                rows.append((len((t or "").encode()), n, n > budget, fits))
            return list(zip(*rows)) or [[]] * 4
        return compute
    return score_columns(df, text, "n_bytes long, n_tokens long, over_limit boolean, "
                                   "fitting_chars long", setup)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str = None,
                     budget: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token budget."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"),
                        os.path.join(folder, "word_bpe_49k.json"), budget)
