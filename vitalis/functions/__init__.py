"""Column expressions: cleaning, typed parsing and domain codes."""

from vitalis.functions.codes import (
    age_band_id, age_category, age_in_years, code_level, flag_small_cells,
    harmonised_sex, icd10_code, icd_chapter, infant_flag, is_pre_covid, period_label,
    sex_flags, 
)
from vitalis.functions.parse import (
    date_from_parts, int_in_range, month_name, month_number, number_in_range,
    parse_export_time, period_start, rescale_rate, truncated_count, year_from_filename,
)
from vitalis.functions.text import (
    blank_to_null, clean_text, fold_accents, record_hash, row_fingerprint,
    slugify, squash_spaces, strip_parenthetical,
)

__all__ = [
    "age_band_id", "age_category", "age_in_years", "code_level",
    "flag_small_cells", "harmonised_sex", "icd10_code", "icd_chapter", "infant_flag",
    "is_pre_covid", "period_label", "sex_flags",
    "date_from_parts", "int_in_range", "month_name", "month_number", "number_in_range",
    "parse_export_time", "period_start", "rescale_rate", "truncated_count",
    "year_from_filename",
    "blank_to_null", "clean_text", "fold_accents", "record_hash",
    "row_fingerprint", "slugify", "squash_spaces", "strip_parenthetical",
]
