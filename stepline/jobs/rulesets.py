"""Rule sets the jobs apply to the feeds."""

from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, Rule

# Cleaning rules of the left feed, in config order.
LEFT_CLEANING_RULES = [
    Rule("note not too long", "note IS NULL OR length(note) < 4000", EXPECT),
    Rule("col2 present", "col2 IS NOT NULL", EXPECT_OR_DROP),
    Rule("known tag", "lower(trim(tag)) IN ('web','store','partner','api','batch')", EXPECT_OR_DROP),
    Rule("col2 non-negative", "col2 >= 0", EXPECT),
]

# Flag column names for the cleaning rules, in the same order.
LEFT_CLEANING_FLAGS = ["ok_note_length", "ok_col2_present", "ok_known_tag", "ok_col2_nonnegative"]
