"""Text decoding, cleaning and tokenization. Null text is treated as empty throughout."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordvote.functions.arrays import bind

Tokenizer = Callable[[Column | str], Column]

# Token delimiters: space, tab, LF, CR and form feed. `\s` would also match the vertical tab.
TOKEN_SEPARATOR_PATTERN = r"[ \t\n\r\f]"
# Match a non-empty line and a line of only ASCII letters. Only CR and LF are line terminators.
LINE_PATTERN = r"[^\r\n]+"
WORD_LINE_PATTERN = r"(?<![^\r\n])[a-zA-Z]++(?![^\r\n])"
# Output format of `word_lines`: words of ASCII letters, each followed by one space.
CLEANED_TEXT_PATTERN = r"\A(?:[a-zA-Z]++ )*+\z"
# A run of identical tokens, each followed by one space.
TOKEN_RUN_PATTERN = r"([^ ]++ )\1*+"

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each run of invalid bytes with one U+FFFD. Never fails."""
    raw_text = (F.col(content) if isinstance(content, str) else content).cast("string")
    return F.regexp_replace(
        F.make_valid_utf8(raw_text), REPLACEMENT_CHARACTER + "+", REPLACEMENT_CHARACTER
    )


def word_lines(text: Column | str) -> Column:
    """Concatenate the lines of only ASCII letters, in order, with one space after each."""
    words = F.regexp_extract_all(_null_to_empty(text), F.lit(WORD_LINE_PATTERN), 0)
    return F.concat_ws(" ", words, F.lit(""))


def count_lines(text: Column | str) -> Column:
    """Count the non-empty lines in a text."""
    return F.regexp_count(_null_to_empty(text), F.lit(LINE_PATTERN)).cast("bigint")


def count_word_lines(text: Column | str) -> Column:
    """Count the lines that `word_lines` keeps."""
    return F.regexp_count(_null_to_empty(text), F.lit(WORD_LINE_PATTERN)).cast("bigint")


def is_cleaned(text: Column | str) -> Column:
    """Return whether a text matches the output format of `word_lines`."""
    return _null_to_empty(text).rlike(CLEANED_TEXT_PATTERN)


def split_on_whitespace(text: Column | str) -> Column:
    """Split on whitespace and drop empty tokens. This is the tokenizer used for training."""
    return F.array_remove(F.split(_null_to_empty(text), TOKEN_SEPARATOR_PATTERN), "")


def split_on_spaces(text: Column | str) -> Column:
    """Split on every single space. This is the tokenizer used by the legacy scoring mode.

    Leading and interior empty tokens are kept and trailing ones are dropped, except that an empty
    text yields one empty token.
    """
    text = _null_to_empty(text)
    is_all_spaces = (text != "") & (F.rtrim(text) == "")
    empty_array = F.array().cast("array<string>")
    return F.when(is_all_spaces, empty_array).otherwise(F.split(F.rtrim(text), " "))


TOKENIZERS: dict[str, Tokenizer] = {
    "whitespace": split_on_whitespace,
    "space": split_on_spaces,
}


def count_tokens(text: Column | str) -> Column:
    """Count the tokens produced by `split_on_whitespace`."""
    return F.size(split_on_whitespace(text)).cast("bigint")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct terms in a text."""
    return F.array_distinct(split_on_whitespace(text))


def words_and_pairs(text: Column | str) -> Column:
    """Return all unigrams, then all bigrams. Bigrams contain a space, so the two never collide."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.transform(
            next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
        )
        return F.concat(words, bigrams)

    return bind(split_on_whitespace(text), append_bigrams)


def hash_bucket(word: Column, n_buckets: int) -> Column:
    """Return a word's hash bucket as a string: the CRC-32 of its bytes modulo ``n_buckets``."""
    return (F.crc32(word.cast("binary")) % n_buckets).cast("string")


def hashed_words(text: Column | str, n_buckets: int) -> Column:
    """Tokenize a text and map each word to its hash bucket (feature hashing)."""
    return F.transform(
        split_on_whitespace(text), lambda word: hash_bucket(word, n_buckets)
    )


def token_runs(text: Column | str) -> Column:
    """Return one string per distinct term, repeating the term and a space for each occurrence.

    Grouping the sorted tokens into runs within the row avoids shuffling every token.
    """
    sorted_text = F.concat_ws(" ", F.sort_array(split_on_whitespace(text)), F.lit(""))
    return F.regexp_extract_all(sorted_text, F.lit(TOKEN_RUN_PATTERN), 0)


def run_term(run: Column | str) -> Column:
    """Extract the term from an element of `token_runs`."""
    return F.substring_index(run, " ", 1)


def run_length(run: Column | str) -> Column:
    """Count the term's occurrences in an element of `token_runs`."""
    return (F.length(run) / F.instr(run, " ")).cast("bigint")


def term_frequencies(text: Column | str) -> Column:
    """Return each distinct term with its count, as ``array<struct<term, value>>``."""
    return F.transform(token_runs(text), lambda run: _term_entry(run, run_length(run)))


def damped_frequencies(text: Column | str) -> Column:
    """Return `term_frequencies` with sublinear scaling: each value is ln(1 + count)."""
    return F.transform(
        token_runs(text), lambda run: _term_entry(run, F.log1p(run_length(run)))
    )


def _term_entry(run: Column, value: Column) -> Column:
    return F.struct(run_term(run).alias("term"), value.alias("value"))
