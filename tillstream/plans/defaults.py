"""Default dates and search keywords for the plans."""

SALE_DAY = "2024-03-01"

# Models are trained on data from HISTORY_START (inclusive) to PREDICTION_START (exclusive).
HISTORY_START = "2024-02-19"
PREDICTION_START = "2024-03-04"

ALL_WORDS_KEYWORD = "RED 手机"
ANY_WORD_KEYWORD = "Wireless café 茶"
