"""Column expressions reused across operators (ids, feeds, statuses, channels) and DataFrame helpers."""

from stillwater.functions.channels import channel_names_where
from stillwater.functions.feeds import feed_name, is_feed_type, status_code, status_description
from stillwater.functions.frames import materialize, rows_where
from stillwater.functions.stations import canonical_station_id, station_id_from_path, station_kind

__all__ = [
    "canonical_station_id",
    "channel_names_where",
    "feed_name",
    "is_feed_type",
    "materialize",
    "rows_where",
    "station_id_from_path",
    "station_kind",
    "status_code",
    "status_description",
]
