"""Two synthetic CSV exports for the tests, with one row for each ingestion rule."""

from pathlib import Path

AVAILABILITY_CSV = """\
_time,title,cFacility,cRegion,host,version,SuccessCount,Total,availability%
2024-01-01 00:00:00.000 UTC,ch_1000000000000000001,fac_0,reg_0,host_0,1.1,1,4,75.0
2024-01-01 00:14:59.990 UTC,ch_1000000000000000001,fac_0,reg_0,host_0,1.1,0,12,100.0
2024-01-01 00:07:00.000 UTC,ch_1000000000000000001,fac_0,reg_0,host_0,1.10,7,16,56.25
2024-01-01 00:15:00.000 UTC,ch_1000000000000000001,fac_0,reg_0,host_0,1.1,0,10,100.0
2024-01-01 00:45:00.000 UTC,c0000000000000000042,fac_0,,host_0,1.1,3,2,-50.0
2024-01-01 00:16:00.000 UTC,1000000000000000001,fac_0,reg_0,host_0,1.1,5,10,50.0
2024-01-01 00:17:00.000 UTC,,fac_0,reg_0,host_0,1.1,5,10,50.0
2024-01-01 00:30:00.000 UTC,channel_without_any_id,fac_0,reg_0,host_0,1.1,1,2,50.0
2024-01-01 00:31:00.000 UTC,ch_9223372036854775808,fac_0,reg_0,host_0,1.1,1,2,50.0
2024-01-01 00:32:00.000 UTC,ch_1000000000000000002,fac_0,reg_0,host_0,1.1,0,0,
2024-01-01 00:46:00.000 UTC,ch_1000000000000000003,fac_0,reg_0,host_0,1.1,,8,
junk,ch_1000000000000000001,fac_0,reg_0,host_0,1.1,1,2,50.0
"""
SUCCESS_CSV = """\
_time,cRegion,host,streamID,Failures,Successes,successRate
2024-01-01 04:45:00.000 UTC,reg_0,host_0,1000000000000000001,1,3,0.75
2024-01-01 04:59:59.990 UTC,reg_0,host_0,1000000000000000001,0,4,1
2024-01-01 05:00:00.000 UTC,reg_0,host_0,1000000000000000001,2,2,0.5
2024-07-01 04:30:00.000 UTC,reg_0,host_0,1000000000000000001,0,8,1
2024-01-01T00:07:00.000-0700,reg_0,host_0,1000000000000000002,3,1,0.25
2024,reg_0,host_0,1000000000000000001,1,1,0.5
2024-01-01 05:00:00.000 UTC,reg_0,host_0,,1,1,0.5
"""


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_export(inbox: Path, feed: str, component: str, name: str, text: str) -> str:
    """Write an export file and return its path relative to the inbox."""
    relative_path = f"feed={feed}/component={component}/{name}"
    write(inbox / relative_path, text)
    return relative_path
