"""Classification of free-text secondary-school labels into tracks.

The rules are tried in order and the first match wins:

1. 'Praktijkonderwijs alle vj' is PRAKTIJK.
2. 'Brugjaar 1-2' and 'HAVO/VWO lj 3' are HAVO/VWO.
3. A label starting with four word characters, a space and two ASCII capitals
   is the word ('VMBO BL lj 3-4' is VMBO); split, the word and the capitals
   ('VMBO BL').
4. A label starting with three or four word characters, a space and two ASCII
   lower-case letters is the word ('HAVO lj 4-5' is HAVO).
5. Anything else has no track.

Word characters are Unicode-aware, hence ``(?U)``. Rules 3 and 4 accept any
word, so new tracks (such as VAVO) surface instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRAKTIJK_LABELS = ("Praktijkonderwijs alle vj",)
HAVO_VWO_LABELS = ("Brugjaar 1-2", "HAVO/VWO lj 3")

# Rule 3 captures the word, or (split) the word, its space and the two capitals;
# rule 4 captures the word. A failed match extracts '', never a real track.
_RULE_UPPER = r"(?U)^(\w{4}) [A-Z]{2}"
_RULE_UPPER_SPLIT = r"(?U)^(\w{4} [A-Z]{2})"
_RULE_LOWER = r"(?U)^(\w{3,4}) [a-z]{2}"

# The five tracks the panel reports as columns, with their column names.
MAIN_TRACKS = {
    "PRAKTIJK": "praktijk",
    "HAVO/VWO": "havo_vwo",
    "VMBO": "vmbo",
    "HAVO": "havo",
    "VWO": "vwo",
}

# The learning paths of VMBO that the split classification reports.
VMBO_PATHS = {
    "VMBO BL": "vmbo_bl",
    "VMBO KL": "vmbo_kl",
    "VMBO GL": "vmbo_gl",
    "VMBO TL": "vmbo_tl",
}


def classify_track(label: Column, split_vmbo: bool = False) -> Column:
    """Track name of a label, or null when no rule matches (or the label is null).

    Each regex rule is one ``regexp_extract``: an empty extract means no match.
    """
    upper = F.regexp_extract(label, _RULE_UPPER_SPLIT if split_vmbo else _RULE_UPPER, 1)
    lower = F.regexp_extract(label, _RULE_LOWER, 1)
    return (
        F.when(label.isin(*PRAKTIJK_LABELS), F.lit("PRAKTIJK"))
        .when(label.isin(*HAVO_VWO_LABELS), F.lit("HAVO/VWO"))
        .when(upper != F.lit(""), upper)
        .when(lower != F.lit(""), lower)
    )


def classify_subtrack(label: Column) -> Column:
    """As :func:`classify_track`, keeping the two-letter learning path."""
    return classify_track(label, split_vmbo=True)
