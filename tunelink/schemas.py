"""Column orders of the tables the jobs produce."""

# The twelve share columns, in output order (alphabetical).
SHARE_COLUMNS = (
    "artist", "created_at", "description", "full_title", "name", "playlist_created_by",
    "screen_name", "song_release_date", "sources", "spotify_url", "title", "type",
)

# Share columns a post contributes.
TWEET_SHARE_COLUMNS = ("spotify_url", "created_at", "screen_name", "name", "sources")

# Share columns the linked page contributes.
PAGE_SHARE_COLUMNS = ("full_title", "title", "description", "artist", "type",
                      "song_release_date", "playlist_created_by")

# Music page types and the category table each one is routed to; the column
# that does not apply to the category is left out of its table.
CATEGORIES = (
    ("song", "music.song", "playlist_created_by"),
    ("playlist", "music.playlist", "song_release_date"),
    ("album", "music.album", "playlist_created_by"),
)
TYPE_TO_CATEGORY = {page_type: name for name, page_type, _ in CATEGORIES}


def category_columns(category: str) -> list[str]:
    dropped = {name: drop for name, _, drop in CATEGORIES}[category]
    return [c for c in SHARE_COLUMNS if c != dropped]
