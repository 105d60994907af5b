"""Classify HTML elements by their class, id or role names.

A name identifies boilerplate only if it has no other subject: ``ad-box`` and ``reader-comments``
match, but ``side-effects``, ``ad-hoc`` and ``css-1ad4k`` don't.
"""

import re

# Keywords that indicate boilerplate regardless of any preceding qualifier.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus".split())
_UNAMBIGUOUS_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        """banner breadcrumb breadcrumbs footer header masthead modal nav navbar newsletter pager
    pagination popup promo sidebar signup toolbar topbar widget""".split()
    )
)
# The full boilerplate set adds ambiguous keywords, which may also be an article's topic.
_REPLY_WORDS = frozenset("discussion replies reply responses".split())
_BOILERPLATE_WORDS = (
    _UNAMBIGUOUS_WORDS
    | _REPLY_WORDS
    | frozenset(
        """advertising alert complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot gdpr legal login menu navigation notice recommended related share sharing side
    social sponsor subscribe tags""".split()
    )
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_CONTAINER_WORDS = frozenset("container layout page wrap wrapper".split())
# Words that only describe position or presentation.
_LAYOUT_WORDS = (
    _ARTICLE_WORDS
    | _CONTAINER_WORDS
    | frozenset(
        """area articles bar block body bottom box button buttons card col column desktop form global
    holder icons inline inner item items label leaderboard left link links list middle mobile module
    outer panel placeholder posts primary right row secondary section site slot space sticky stories
    text thread top unit zone""".split()
    )
)
# Names with these prefixes describe a single page's state or topic rather than the template.
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_SERIAL_NUMBER = re.compile(r"[-_]\d++(?![a-z])")
# Capture a word without its short numeric suffix, or else match any token between separators.
_WORD = re.compile(r"([a-z]++)\d{0,4}+(?![^-_])|[^-_]++")


def extract_template_names(attribute_value: str) -> set[str]:
    """Return an attribute's names, dropping state names and serial numbers (as in ``post-123``)."""
    names = _SERIAL_NUMBER.sub("", attribute_value).split()
    return {name for name in names if not name.startswith(_STATE_PREFIXES)}


def _split_words(name: str) -> list[str]:
    return [match[1] or match[0] for match in _WORD.finditer(name)]


def _matches_keywords(name: str, keywords: frozenset[str]) -> bool:
    semantic_words = [word for word in _split_words(name) if word not in _LAYOUT_WORDS]
    if keywords.isdisjoint(semantic_words):
        return False
    return (
        _BOILERPLATE_WORDS.issuperset(semantic_words)
        or semantic_words[-1] in keywords & _UNAMBIGUOUS_WORDS
    )


def declares_furniture(name: str) -> bool:
    """Return whether the name identifies boilerplate, such as a menu, advert, notice or comment."""
    return _matches_keywords(name, _BOILERPLATE_WORDS)


def declares_advert(name: str) -> bool:
    """Return whether the name identifies an advert."""
    return _matches_keywords(name, _ADVERT_WORDS)


def declares_header(name: str) -> bool:
    """Return whether the name identifies a header, which may contain a title."""
    return _matches_keywords(name, frozenset(["header"]))


def declares_article(name: str) -> bool:
    """Return whether the name contains an article keyword and no boilerplate keywords."""
    return not _ARTICLE_WORDS.isdisjoint(_split_words(name)) and not mentions_furniture(
        name
    )


def declares_frame(name: str) -> bool:
    """Return whether the name identifies a container for a sidebar or menu plus other content."""
    words = set(_split_words(name))
    return bool(words & _CONTAINER_WORDS and words & {"nav", "side", "sidebar"})


def mentions_comments(name: str) -> bool:
    """Return whether the name contains a comment or reply keyword.

    User comments are the only boilerplate that may be much longer than the article.
    """
    return not (_COMMENT_WORDS | _REPLY_WORDS).isdisjoint(_split_words(name))


def mentions_furniture(name: str) -> bool:
    """Return whether the name contains any boilerplate keyword."""
    return not _BOILERPLATE_WORDS.isdisjoint(_split_words(name))


def is_semantic_id(name: str, is_anchor: bool) -> bool:
    """Return whether an id describes its element's purpose.

    Anchor ids are checked more strictly because they may just repeat heading text.
    """
    return _matches_keywords(
        name, _UNAMBIGUOUS_WORDS if is_anchor else _BOILERPLATE_WORDS
    ) or (not is_anchor and (declares_article(name) or declares_frame(name)))
