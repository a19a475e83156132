"""Record layouts and fixed values of the rating pipeline."""

from __future__ import annotations

# Payload of a raw topic message as the counting job declares it: six text fields.
RATING_SCHEMA = ("movieId string, rating string, datetime string, "
                 "longitude string, latitude string, city string")
RATING_FIELDS = ["movieId", "rating", "datetime", "longitude", "latitude", "city"]

# Payload of a count changelog / alert message. Bounds stay text; the count is read
# separately as a 64-bit integer.
AGGREGATE_TEXT_SCHEMA = "window_start string, window_end string, city string"

# Columns of a message envelope as a topic delivers it.
ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                   "offset bigint, timestamp timestamp, timestampType int")

# Label given to points no region covers.
UNKNOWN = "Unknown"

# Valid rating texts: half stars from 0.5 to 5.0.
VALID_RATINGS = ["0.5", "1.0", "1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5", "5.0"]

# Pipeline parameters of the original deployment.
WINDOW = "1 minute"
WATERMARK = "10 minutes"
ALERT_THRESHOLD = 20
RETENTION_DAYS = 30
LANDING_INTERVAL = "15 minutes"

# Text layouts: the window key, and window bounds inside JSON values.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
