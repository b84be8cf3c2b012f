"""Mappings from raw export values to canonical terms for direction, traffic class and flight type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName
from offblock.functions.text import cleaned, present

ARRIVAL = "A"
DEPARTURE = "D"
FERRY = "FERRY"

# Canonical terms and their (mostly Italian) aliases, by field.
VOCABULARIES = {
    "ad": {
        ARRIVAL: (),
        DEPARTURE: ("P",),
    },
    "transport": {
        "PASSENGERS": ("PASSEGGERI", "SCALO TECNICO", "VARI"),
        "FREIGHTER": ("CARGO", "POSTALE"),
    },
    "flt_type": {
        "SCHEDULE": ("LINEA",),
        "EXTRA": ("BIS",),
        "STATE": ("STATO",),
        "TECHNICAL": ("VOLO TECNICO",),
        FERRY: (
            "POSIZIONAMENTO",
            "FERRY/POSIZIONAMENTO",
            "FERRY / POSIZIONAMENTO",
            "FERRY-POSIZIONAMENTO",
        ),
    },
}


def normalize_term(
    text: ColumnOrName, vocabulary: dict[str, tuple[str, ...]]
) -> Column:
    """Map the text to its canonical term. Unmapped values are returned trimmed and uppercased."""
    entries = [
        (alias, term)
        for term, aliases in vocabulary.items()
        for alias in (term, *aliases)
    ]
    term_map = F.create_map(*[F.lit(value) for entry in entries for value in entry])
    cleaned_text = cleaned(present(text))
    # Most values need no cleaning, so look up the raw value first.
    return F.coalesce(
        F.try_element_at(term_map, text),
        F.try_element_at(term_map, cleaned_text),
        cleaned_text,
    )
