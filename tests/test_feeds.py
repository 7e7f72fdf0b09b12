"""Stored feeds from small files made up for the test: any order, repeats, late and faulty deliveries."""

import datetime as dt
import gzip

from dayloom import params
from dayloom.sources.report_files import header_positions

RUN = params.RUN_TS
COUNTERS = "Daily Device Installs,Daily Device Uninstalls,Daily Device Upgrades,Total User Installs,Daily User Installs,Daily User Uninstalls,Active Device Installs"


def test_headers():
    assert header_positions(' DATE ,"Media Source, (pid)",media_source,installs') == {"date": 0, "installs": 3, "media_source": 1}
    assert header_positions("") == {}
