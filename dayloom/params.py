"""Business constants shared by the jobs.

These are parameters of the product, not tuning knobs: the reporting zone, the
product line, the event families each report counts and the default run clock.
"""

from __future__ import annotations

import datetime as _dt

# Reporting zone: a business day is a calendar day in this zone.
REPORT_ZONE = "America/Toronto"

# Product line whose events feed the detail table.
PRODUCT_LINE = "ai_fashion"

# E-mail domains of internal test accounts (compared trimmed and lower-cased).
TEST_EMAIL_DOMAINS = ("qa.lumen.test",)

# XOR mask applied to decoded referral codes.
REFERRAL_MASK = 255

# Clock used for log lines without a client time, and the default report day.
RUN_TS = _dt.datetime(2025, 1, 3, 0, 0, 0)
AS_OF = _dt.date(2025, 1, 3)

# Default report days of the delivered data.
FIRST_DAY = _dt.date(2024, 10, 1)
LAST_DAY = _dt.date(2024, 12, 31)

# Default file date of log paths whose date segment does not parse.
DEFAULT_FILE_DATE = _dt.date(2024, 11, 1)

# Event families (names are lower case in the detail table).
# Post detail views of the three editorial modules.
DETAIL3 = ("v_star_post_detail", "v_magazine_post_detail", "v_brand_post_detail")
# DETAIL3 plus creator post detail views.
DETAIL4 = DETAIL3 + ("v_kol_post_detail",)
# Content consumption: post detail views and product detail views.
CONSUME = DETAIL4 + ("v_product_detail",)
# Feed exposures.
FEED = ("v_home_feeds", "v_shop_feeds", "v_star_post_feeds", "v_brand_post_feeds", "v_kol_post_feeds")
# Home module exposures.
HOME = ("v_home_star", "v_home_magazine", "v_home_brand", "v_home_feeds")
# Post reads.
READ = ("r_star_post_detail", "r_magazine_post_detail", "r_brand_post_detail", "r_kol_post_detail")
# Channel views: DETAIL3 plus star and brand feeds.
COL5 = DETAIL3 + ("v_star_post_feeds", "v_brand_post_feeds")
# COL5 plus creator post detail views.
COL6 = COL5 + ("v_kol_post_detail",)
# COL6 plus creator feeds.
COL7 = COL6 + ("v_kol_post_feeds",)
# Home modules and their exposure and click events.
HOME_MODULES = ("star", "magazine", "brand", "feeds")
# Channel kinds by kol_type.
CHANNEL_KINDS = {2: "star", 3: "magazine", 4: "brand"}

# Retention offsets in days.
RETENTION_OFFSETS = (1, 7, 30)

# Restatement windows in days.
DOWNLOAD_LOOKBACK_DAYS = 90
VIDEO_WINDOW_DAYS = 30
ATTRIBUTION_WINDOW_DAYS = 30
IOS_FILE_WINDOW_DAYS = 8

# Parts of the first-active tables, by a hash of the id: a merge rewrites those whose ids changed.
FIRST_ACTIVE_BUCKETS = 64
