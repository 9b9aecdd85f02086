"""SQL statements (DuckDB dialect) that state what the corpus jobs return.

They are an independent second formulation used by the test-suite: the tables
are registered as views under their own names and each statement's rows are
compared with the Spark job's rows.  They share these building blocks.
"""

# Document entries: base name after the last '/', hidden names and markers excluded.
DOC_ENTRIES = r"""
doc_entries AS (
  SELECT file_id, collection, path, regexp_replace(path, '(?s)^.*/', '') AS doc_id
  FROM text_files
  WHERE NOT (starts_with(regexp_replace(path, '(?s)^.*/', ''), '.')
             OR starts_with(regexp_replace(path, '(?s)^.*/', ''), '_'))
)"""

# Document lines, each line_id once, null text as ''.
DOC_LINES = r"""
doc_lines AS (
  SELECT DISTINCT l.line_id, l.file_id, e.doc_id, e.collection, l.line_no,
         coalesce(l.text, '') AS text, l.written_at, l.batch_id
  FROM text_lines l JOIN doc_entries e USING (file_id)
)"""

# Word-count tokens and their cleaned words.
TOKENS = r"""
tokens AS (
  SELECT line_id, doc_id, collection, written_at, tok AS token,
         lower(regexp_replace(tok, '[^A-Za-z0-9]', '', 'g')) AS word
  FROM (SELECT *, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS tok FROM doc_lines)
)"""

STOP_LIST = ("'about', 'and', 'are', 'com', 'for', 'from', 'how', 'that', 'the', 'this', 'was', "
             "'what', 'when', 'where', 'who', 'will', 'with', 'www'")

# Kept scoring-term occurrences.
TERMS = r"""
terms AS (
  SELECT line_id, doc_id, collection, term
  FROM (SELECT *, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS term FROM doc_lines)
  WHERE regexp_full_match(term, '[a-z][a-z0-9]{2,}') AND term NOT IN (""" + STOP_LIST + r""")
)"""

TERM_COUNTS = r"""
term_counts AS (
  SELECT doc_id, term, count(*)::BIGINT AS term_count FROM terms GROUP BY doc_id, term
)"""

CORPUS_SIZE = "(SELECT count(DISTINCT doc_id) FROM doc_entries)"

SCORES = r"""
scores AS (
  SELECT doc_id, term, term_count,
         sum(term_count) OVER (PARTITION BY doc_id)::BIGINT AS doc_length,
         count(*) OVER (PARTITION BY term)::BIGINT AS doc_freq,
         """ + CORPUS_SIZE + r"""::BIGINT AS n_docs
  FROM term_counts
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
