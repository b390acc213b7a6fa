"""The ordered list of spending categories that every classifier takes as a parameter."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.schemas import TAXONOMY, require_columns
from spendlake.sources.tables import create_small_table

# A taxonomy is sent to every task, so its size is checked when it is read from a table.
MAX_CATEGORIES = 1_000
MAX_KEYWORD_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Category:
    """A category's name, keywords and optional prototype vector from an external encoder."""

    name: str
    keywords: tuple[str, ...]
    prototype: tuple[float | None, ...] | None = None

    @property
    def search_terms(self) -> list[str]:
        """The distinct non-empty keywords, in code point order."""
        return sorted(set(self.keywords) - {""})

    @property
    def prototype_text(self) -> str:
        """The text that an encoder embeds to produce the category's prototype."""
        return " ".join((self.name, *self.keywords))


@dataclass(frozen=True)
class Taxonomy:
    """An ordered set of categories. Ties are resolved in favour of the earlier category."""

    categories: tuple[Category, ...]

    def __post_init__(self):
        if len(set(self.names)) != len(self.categories):
            raise ValueError("A taxonomy cannot name a category twice")

    @property
    def names(self) -> list[str]:
        """The category names, in taxonomy order."""
        return [category.name for category in self.categories]

    def category_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``category``, so that reports can include unused categories."""
        return create_small_table(
            spark, [[name] for name in self.names], {"category": "string"}
        )

    def keyword_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``category`` and distinct non-empty ``keyword``."""
        pairs = [
            [category.name, keyword]
            for category in self.categories
            for keyword in category.search_terms
        ]
        return create_small_table(
            spark, pairs, {"category": "string", "keyword": "string"}
        )

    @classmethod
    def from_keywords(cls, keywords: Mapping[str, Sequence[str]]) -> Self:
        """Build a taxonomy from a mapping of category names to keywords, preserving its order."""
        return cls(
            tuple(Category(name, tuple(terms)) for name, terms in keywords.items())
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Read ``category``, ``category_pos``, ``keywords`` and the optional ``prototype`` column.

        A table that exceeds the size limits raises ``ValueError`` instead of being truncated.
        """
        require_columns(df.columns, TAXONOMY, "taxonomy")
        keywords = F.array_compact("keywords")
        prototype = "prototype" if "prototype" in df.columns else F.lit(None)
        byte_length = F.octet_length(F.concat_ws(" ", keywords))
        row_count, keyword_bytes = (
            df.coalesce(1).agg(F.count("*"), F.sum(byte_length)).first()
        )
        if row_count > MAX_CATEGORIES or (keyword_bytes or 0) > MAX_KEYWORD_BYTES:
            raise ValueError(
                f"A taxonomy may have {MAX_CATEGORIES} categories"
                f" and {MAX_KEYWORD_BYTES} bytes of keywords at most"
            )
        ordered = df.orderBy("category_pos", "category").select(
            "category", keywords, prototype
        )
        categories = (
            Category(
                name, tuple(terms or ()), None if vector is None else tuple(vector)
            )
            for name, terms, vector in ordered.take(MAX_CATEGORIES)
        )
        return cls(tuple(categories))


# The built-in vocabulary: 17 common spending categories in tie-breaking order, with keywords.
_BUILT_IN_VOCABULARY = {
    "electronics": [
        "computer",
        "phone",
        "laptop",
        "tablet",
        "tv",
        "television",
        "audio",
        "camera",
        "gaming",
        "tech",
    ],
    "restaurants": [
        "restaurant",
        "cafe",
        "coffee",
        "food",
        "dining",
        "pizza",
        "burger",
        "bar",
        "pub",
    ],
    "travel": [
        "hotel",
        "flight",
        "airline",
        "travel",
        "trip",
        "vacation",
        "car rental",
        "taxi",
        "uber",
    ],
    "entertainment": [
        "movie",
        "cinema",
        "theater",
        "concert",
        "show",
        "game",
        "streaming",
        "netflix",
    ],
    "clothing": [
        "clothing",
        "apparel",
        "fashion",
        "shoes",
        "shirt",
        "pants",
        "dress",
        "jacket",
    ],
    "groceries": ["grocery", "supermarket", "walmart", "target", "costco", "safeway"],
    "healthcare": [
        "hospital",
        "clinic",
        "doctor",
        "pharmacy",
        "medical",
        "health",
        "dental",
    ],
    "utilities": ["electric", "water", "gas", "utility", "internet", "phone", "cable"],
    "gas_station": ["gas", "fuel", "petrol", "station", "shell", "bp", "exxon"],
    "pharmacy": ["pharmacy", "cvs", "walgreens", "rite aid", "drugstore"],
    "education": ["school", "university", "college", "tuition", "education", "course"],
    "sports": ["gym", "fitness", "sport", "athletic", "nike", "adidas"],
    "home_improvement": ["home depot", "lowes", "hardware", "furniture", "ikea"],
    "automotive": ["car", "auto", "vehicle", "tire", "repair", "mechanic"],
    "banking": ["bank", "atm", "withdrawal", "deposit", "transfer", "financial"],
    "insurance": ["insurance", "premium", "coverage"],
    "subscription": ["subscription", "monthly", "recurring", "membership"],
}

DEFAULT_TAXONOMY = Taxonomy.from_keywords(_BUILT_IN_VOCABULARY)
