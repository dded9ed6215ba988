"""Derive boilerplate hints from an HTML element's classes, id and role. A wrapper element can override these hints."""

import re
from enum import IntEnum
from functools import lru_cache

# Keywords for non-article content, for page layout, and generic terms that can describe any part of a page.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies promo replies sponsor "
    "sponsored sponsors".split()
)
LAYOUT_WORDS = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu nav navbar navigation "
    "newsletter notice popup related share sidebar social subscribe".split()
)
FILLER_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons col column container content dialog form global icon "
    "icons inline inner is item items js left link links list main media modal outer page panel post posts primary "
    "reader right row secondary section signup site slot stories text thread top unit user visually widget wrap "
    "wrapper".split()
)
# Prefixes that indicate a state or a topic, as in has-sidebar or category-comments.
QUALIFIERS = frozenset("category has no tag with without".split())
HIDDEN = "hidden"

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Hint(IntEnum):
    """Strength of a boilerplate hint.

    WEAK is a keyword inside a longer name, such as related-work. LAYOUT corresponds to LAYOUT_WORDS,
    and FOREIGN to BOILERPLATE_WORDS or HIDDEN.
    """

    NONE = 0
    WEAK = 1
    LAYOUT = 2
    FOREIGN = 3


@lru_cache(2**14)
def hint_of(label: str, ignored: str = "") -> Hint:
    """Return the strongest hint among the names in a label such as `div.post.sidebar`, skipping the `ignored` word."""
    names = (
        [word.lower() for word in _WORD.findall(name)] for name in label.split(".")[1:]
    )
    return max(
        (
            _classify_words([word for word in words if word != ignored])
            for words in names
        ),
        default=Hint.NONE,
    )


def _classify_words(words: list[str]) -> Hint:
    """Classify a name by its last non-filler word, since the head of an English compound comes last."""
    keywords = [word for word in words if word not in FILLER_WORDS]
    if not keywords or words[0] in QUALIFIERS:
        return Hint.WEAK if "widget" in words else Hint.NONE
    if keywords == [HIDDEN] or keywords[-1] in BOILERPLATE_WORDS:
        return Hint.FOREIGN
    if keywords[-1] in LAYOUT_WORDS:
        return Hint.LAYOUT
    return (
        Hint.NONE
        if (BOILERPLATE_WORDS | LAYOUT_WORDS | {"widget"}).isdisjoint(words)
        else Hint.WEAK
    )
