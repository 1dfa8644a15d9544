"""Heuristic cues for an HTML element's role, derived from its tag name and attributes."""

import re
from functools import lru_cache
from itertools import chain

# Keywords found in tag names and in class, id and role attributes, grouped by the role they suggest.
CONTENT_WORDS = {
    "article": "article post entry story blog",
    "content": "main content body text prose primary",
}
BOILERPLATE_WORDS = {
    "navigation": "nav navbar navigation menu menubar breadcrumb crumbs pagination pager toc skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget rail complementary secondary",
    "advert": "ad advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "dialog cookie consent gdpr notice alert modal popup overlay paywall disclaimer",
    "comment": "comment reply replies respond response discussion disqus thread feedback",
    "related": "related recommended popular trending teaser share sharing social tag more",
    "form": "form fieldset search login signup subscribe newsletter",
    "byline": "byline meta author date bio",
}
CUES = (*CONTENT_WORDS, *BOILERPLATE_WORDS)

_WORD_TO_BIT = {
    word: 1 << CUES.index(cue)
    for cue, words in (CONTENT_WORDS | BOILERPLATE_WORDS).items()
    for word in words.split()
}
CONTENT_MASK = (1 << len(CONTENT_WORDS)) - 1
BOILERPLATE_MASK = (1 << len(CUES)) - 1 - CONTENT_MASK
# Additional bit flags for hidden text and link text.
HIDDEN, LINK = 1 << len(CUES), 2 << len(CUES)

# Elements that hold UI controls or fallback content rather than readable text.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Phrases typical of short boilerplate blocks, in English, German, French and Spanish.
BOILERPLATE_PHRASE = re.compile(
    r"©|\b(?:copyright|rights reserved|cookie|privacy|advertis|sponsor|newsletter|subscri|sign up"
    r"|log in|comments?\b|repl(?:y|ies)|wrote:|says:|posted by|related|read more|share this"
    r"|kommentar|anzeige|werbung|impressum|datenschutz|commentaire|publicité|abonne|comentario"
    r"|publicidad|suscr)"
)

# Keywords that also match as the prefix or suffix of a compound, such as `topnav`.
_COMPOUND_KEYWORDS = "|".join(
    ["nav", "menu", *(word for word in _WORD_TO_BIT if len(word) > 5)]
)
_COMPOUND_PATTERN = re.compile(
    rf"\A(?:{_COMPOUND_KEYWORDS})|(?:{_COMPOUND_KEYWORDS})(?=s?\Z)"
)
# Class names that indicate a state or topic rather than a role, such as `has-comments`.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|is|with|without|tag|category)-\S*")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_cues(tag: str, attributes: str) -> int:
    """Return the bitmask of `CUES`, `HIDDEN` and `LINK` flags for a start tag."""
    mask = HIDDEN if tag in HIDDEN_TAGS else _keyword_mask(tag)
    for name, *values in _ATTRIBUTE.findall(attributes):
        match name.lower(), "".join(values):
            case "class" | "id" | "role" | "itemprop", words:
                mask |= _keyword_mask(words)
            case "href", _:
                mask |= LINK
            case ("hidden", _) | ("aria-hidden", "true"):
                mask |= HIDDEN
            case "style", style if _INVISIBLE.search(style):
                mask |= HIDDEN
    return mask


@lru_cache(maxsize=2**12)
def _keyword_mask(text: str) -> int:
    words = map(str.lower, _WORD.findall(_MODIFIER.sub("", text)))
    variants = (
        (word, word.removesuffix("s"), *_COMPOUND_PATTERN.findall(word))
        for word in words
    )
    return sum(
        {_WORD_TO_BIT.get(variant, 0) for variant in chain.from_iterable(variants)}
    )
