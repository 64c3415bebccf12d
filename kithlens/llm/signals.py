"""Document-level quality signals that distinguish prose from junk. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from kithlens.llm.words import Words, dense_codes, offsets, make_text_udf

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of eight that the text holds twice or more, its first place included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_function_words": "words among the FUNCTION_WORDS",
    "n_plain_words": "words of letters with ordinary punctuation",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words in capitals",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
}

# The most common articles, conjunctions, prepositions and forms of "to be" in four languages.
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for with as was on be",
    "fr": "de la le et les des en un une du que est pour qui dans",
    "de": "der die und in den von zu das mit sich des auf für ist im",
    "es": "de la que el en y a los del se las por un para con",
}

_PLAIN_WORD = r"""^[("'“‘«„¿¡]?\pL[\pL\pM'’-]*[)"”»]?[.,;:?!]?[)"”»]?$"""


def text_signals(text: Column | str) -> Column:
    """Return a struct of the `SIGNALS`, all of which are 0 for a null or empty text."""
    return make_text_udf(
        _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )(text)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocab = words.vocabulary
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.invert(pc.ascii_is_space(lines.vocabulary))
    function_words = pa.array(" ".join(FUNCTION_WORDS.values()).split())
    # Two words share an id if and only if they are equal and occur in the same text.
    word_ids = dense_codes(words.owners << 32 | words.codes)
    counts = {
        "n_words": words.counts,
        "word_chars": _sum_per_text(words, pc.utf8_length(vocab)),
        "n_symbols": _sum_per_text(
            words, pc.count_substring_regex(vocab, "[#*$%&|<>]")
        ),
        "n_dup_lines": _sum_per_text(lines, is_nonblank)
        - _sum_per_text(lines.distinct(), is_nonblank),
        "n_repeat_words": words.total(_in_repeated_ngram(word_ids)),
        "n_lines": _sum_per_text(lines, is_nonblank),
        "n_distinct_words": words.distinct().counts,
        "n_stutters": words.total(np.diff(word_ids, prepend=-1) == 0),
        "n_function_words": _sum_per_text(
            words, pc.is_in(pc.utf8_lower(vocab), function_words)
        ),
        "n_plain_words": _sum_per_text(
            words, pc.match_substring_regex(vocab, _PLAIN_WORD)
        ),
        "n_letterless_words": words.counts
        - _sum_per_text(words, pc.match_substring_regex(vocab, r"\pL")),
        "n_capital_words": _sum_per_text(words, pc.utf8_is_upper(vocab)),
        "n_sentence_ends": _sum_per_text(
            words, pc.is_in(pc.utf8_slice_codeunits(vocab, -1), pa.array(list(".?!")))
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], list(SIGNALS))


def _sum_per_text(words: Words, vocab_values: pa.Array) -> np.ndarray:
    return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.codes])


def _in_repeated_ngram(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a repeated 8-gram, found exactly by assigning ids to 2-, 4- and 8-grams in turn.

    An n-gram spanning two texts needs no special handling: it contains ids from both, at a split that occurs only once.
    """
    num_words = len(ids)
    for half_width in (1, 2, 4):
        ids = dense_codes(ids[:-half_width] << 32 | ids[half_width:])
    is_repeat_start = np.zeros(num_words, bool)
    is_repeat_start[: len(ids)] = np.bincount(ids)[ids] > 1
    cumulative_starts = offsets(is_repeat_start)
    return (
        cumulative_starts[1:]
        > cumulative_starts[np.maximum(np.arange(num_words) - 7, 0)]
    )
