"""Extract form ids from URLs pasted by form owners."""

from pyspark.sql import Column
from pyspark.sql.functions import ifnull, regexp_extract, regexp_replace, try_url_decode

from askveil.functions.text import empty_to_null

_QUERY = r"\A[^?#]*+\?([^#]*+)"
_PATH = r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?(?://[^/?#]*+)?([^?#]*+)"
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# The form id appears either in the query string or in the path of a short link.
ID_PARAMETER = r"(?:\A|&)id=([^&]+)"
SHORT_LINK = r"/r/([A-Za-z0-9_-]+)"


def form_id_in(url: Column) -> Column:
    """Extract the first non-empty ``id`` parameter (decoded), else the short-link id, else null.

    Pasted URLs often contain spaces and malformed percent-escapes, which ``parse_url`` rejects.
    This function tolerates both and leaves malformed escapes unchanged.
    """
    encoded_id = regexp_extract(regexp_extract(url, _QUERY, 1), ID_PARAMETER, 1)
    decoded_id = try_url_decode(regexp_replace(encoded_id, _BAD_ESCAPE, "%25"))
    short_link_id = regexp_extract(regexp_extract(url, _PATH, 1), SHORT_LINK, 1)
    return ifnull(empty_to_null(decoded_id), empty_to_null(short_link_id))
