"""Per-corpus configuration: the language edition and the entity classes to tag."""

from collections.abc import Iterable
from dataclasses import dataclass
from locale import locale_alias

DEFAULT_HOST = "dbpedia.org"

# Keywords that identify redirect pages, which are excluded from the corpus.
REDIRECT_KEYWORDS = ("#REDIRECT", "#Redirect")

# Interlanguage link prefixes: the two-letter codes of all locales, plus additional edition codes.
LANGUAGE_PREFIXES = (
    *sorted({name[:2] for name in locale_alias.values() if name[2:3] in ("_", ".")}),
    *(
        "als ang arz ast azb bar bat-smg be-tarask be-x-old bpy cbk-zam ceb ckb fiu-vro io jv la lmo map-bms min mwl "
        "nap nds nds-nl pms pnb roa-rup roa-tara scn sco sh simple vec vo war zh-classical zh-min-nan zh-yue"
    ).split(),
)

# Entity classes tagged by default, highest precedence first.
ENTITY_CLASSES = ("Organisation", "Person", "Place")

# Label for tokens outside any entity.
OUTSIDE_LABEL = "O"


@dataclass(frozen=True)
class Edition:
    """A language edition of the encyclopedia and the knowledge base host used in its page IRIs."""

    language: str
    host: str = DEFAULT_HOST
    redirect_keywords: tuple[str, ...] = REDIRECT_KEYWORDS
    language_prefixes: tuple[str, ...] = LANGUAGE_PREFIXES

    @property
    def resource_prefix(self) -> str:
        """The prefix shared by all page IRIs. The English edition has no language subdomain."""
        subdomain = "" if self.language in ("en", "") else f"{self.language}."
        return f"http://{subdomain}{self.host}/resource/"


def sort_by_precedence(classes: Iterable[str]) -> tuple[str, ...]:
    """Return distinct class names by precedence: longest first, with ties broken by code point order."""
    return tuple(sorted(set(classes), key=lambda name: (-len(name), name)))


def get_class_labels(classes: Iterable[str]) -> tuple[str, ...]:
    """Return the uppercase token label for each class."""
    return tuple(name.upper() for name in classes)
