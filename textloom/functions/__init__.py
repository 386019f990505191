"""Column -> Column expressions for text."""

from textloom.functions.text import (
    EDGE_SPACE, FINAL_LINE_BREAK, LINE_BREAK, MARKER, NON_WORD, TOKEN, WHITE_SPACE, WORD_START,
    append_line_number, clean_tokens, code_point_length, drop_first_token, is_marker,
    join_tokens, keep_word_tokens, lowercase, normalize_name, remove_stopwords,
    split_line_breaks, strip_nonword, tokenize, trim_space, utc_day,
)
