"""Text analysis columns: documents, sentences and tokens.

All expressions are built-in Spark functions, so tokenizing runs inside the JVM and
codegen. Regular expressions use Java syntax.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends of sentences and dictionary fields.
EDGE_SPACE = " \t\r\n"

#: Where a document is cut into sentences: a run of '.', '!' or '?' followed by white
#: space or the end of the text (both removed), or a run of line breaks.
SENTENCE_BOUNDARY = r"[.!?]+(?:[ \t\r\n]+|\z)|[\r\n]+"

#: A token: an http(s) URL that does not end in '.', '!' or '?'; or an optional '#' or
#: '@' and a run of letters, marks, digits and underscores, where runs joined by one
#: apostrophe (' or U+2019) or hyphen stay one token.
TOKEN = (
    r"https?://[^ \t\r\n]*[^ \t\r\n.!?]"
    r"|[#@]?[\p{L}\p{M}\p{N}_]+(?:['\x{2019}-][\p{L}\p{M}\p{N}_]+)*"
)


def assemble_document(text: Column) -> Column:
    """The whole tweet text is one unit of analysis, unchanged."""
    return text


def trim_edges(c: Column) -> Column:
    """Trim spaces, tabs, CR and LF from both ends."""
    return F.btrim(c, F.lit(EDGE_SPACE))


def split_sentences(document: Column) -> Column:
    """Cut a document into trimmed, non-empty sentences; null stays null."""
    pieces = F.split(document, SENTENCE_BOUNDARY, -1)
    return F.filter(F.transform(pieces, trim_edges), lambda s: F.length(s) > 0)


def tokenize(sentences: Column) -> Column:
    """Tokens of each sentence, sentence by sentence, case kept; null stays null."""
    return F.flatten(
        F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(TOKEN), F.lit(0)))
    )


def tokenize_text(text: Column) -> Column:
    """Tokens of a raw text: sentences first, then tokens."""
    return tokenize(split_sentences(assemble_document(text)))


def lower_all(words: Column) -> Column:
    """Unicode lower case of every element."""
    return F.transform(words, F.lower)
