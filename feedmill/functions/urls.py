"""Link and author columns of a post record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill import settings

# A body link: lower-case http:// or https:// followed by the longest run of
# characters that are not white space.  White space is listed explicitly so
# that the match does not depend on the regex engine's idea of \s; the class
# holds exactly these code points: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
URL_PATTERN = (
    r"https?://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def first_url(text: Column | str) -> Column:
    """Leftmost web link in ``text``; NULL when there is none or text is NULL."""
    return F.regexp_substr(F.col(text) if isinstance(text, str) else text, F.lit(URL_PATTERN))


def source_url(body: Column | str, link: Column | str) -> Column:
    """Link of the body when it has one, else the post's own link."""
    link_col = F.col(link) if isinstance(link, str) else link
    return F.coalesce(first_url(body), link_col)


def post_url(permalink: Column | str, base_url: str = settings.BASE_URL) -> Column:
    """Absolute post URL: the base followed directly by the permalink."""
    return F.concat(F.lit(base_url), F.col(permalink) if isinstance(permalink, str) else permalink)


def author_or_placeholder(author: Column | str, placeholder: str = settings.AUTHOR_PLACEHOLDER) -> Column:
    """Author name, or the placeholder text for a deleted account."""
    return F.coalesce(F.col(author) if isinstance(author, str) else author, F.lit(placeholder))
