"""Synthetic golden data: two daily snapshots, three poll responses and hand-computed results."""

from datetime import date

from tests.support import write_landing_file

RUN_DATE = date(2021, 3, 5)
REPORT_DATE = date(2021, 3, 4)

HEADER = (
    "Country_Region,Confirmed,Deaths,Recovered,Active,Province_State,FIPS,Admin2,Last_Update,"
    "Lat,Long_,Combined_Key,Case_Fatality_Ratio,Incident_Rate"
)
PREVIOUS_DAY_CSV = f"""{HEADER}
Alpha,150,10,50,90,North,,,,,,,99,
Alpha,50,0,50,0,South,,,,,,,99,
Beta,50,5,10,35,,,,,,,,,
"Gamma, South",10,0,0,10,,,,,,,,,
Zeta,10,0,0,10,,,,,,,,,
Epsilon,10,0,0,10,,,,,,,,,
Delta,10,0,0,10,,,,,,,,,
Blank,20,2,,,,,,,,,,,
Omega,0,0,0,0,,,,,,,,,
Zero,0,0,0,0,,,,,,,,,
Revised,100,10,0,90,,,,,,,,,
Tied,100,10,0,90,,,,,,,,,
Gone,5,0,0,5,,,,,,,,,
,1,0,0,1,,,,,,,,,
"""
CURRENT_DAY_CSV = f"""{HEADER}
Tied,80,10,0,70,,,,,,,,,
Alpha,300,20,60,220,North,,,,,,,99,
Alpha,100,10,60,30,South,,,,,,,99,
Beta,80,8,30,42.0,,,,,,,,,
"Gamma, South",40,4,5,31,,,,,,,,,
Zeta,40,2,5,34,,,,,,,,,
Epsilon,40,2,5,33,,,,,,,,,
Delta,40,2,5,33,,,,,,,,,
Blank,25,2,N/A,,,,,,,,,,
Omega,0,1,0,0,,,,,,,,,
Zero,0,0,0,0,,,,,,,,,
Revised,80,10,0,70,,,,,,,,,
New,9999,0,0,9999,,,,,,,,,
,5000,0,0,5000,,,,,,,,,
"""
EXPECTED_MESSAGE = (
    " TOP_10 countries for the incidence of the COVID-19 \n\nReport for: 04-03-2021\n\n"
    "Country➨Growth\nAlpha➨200\nBeta➨30\nGamma, South➨30\nZeta➨30\nDelta➨30\nEpsilon➨30\n"
    "Blank➨5\nOmega➨0\nZero➨0\nRevised➨-20\n"
)

REGISTRY = [(101,), (202,), (202,)]
RESPONSES = [
    '{"result":[{"message":{"chat":{"id":303}}},{"message":{"chat":{"id":101}}},'
    '{"message":{"chat":{"id":303}}},{"message":{"chat":{"id":-1001234567890}}},\n'
    '{"message":{"chat":{"id":"404"}}}]}',
    '{"result":[]}',
    '{"result":[{"message":{"chat":{"id":404}}},{"edited_message":{"chat":{"id":606}}},'
    '{"update_id":7,"message":{"chat":{"id":505}}}]}',
]
EXPECTED_RECIPIENTS = [-1001234567890, 101, 202, 303, 404, 505]


def write_input_files(folder):
    """Write both snapshots and all responses, and return the snapshot root and the feed folder."""
    write_landing_file(folder, "snapshots/03-03-2021.csv", PREVIOUS_DAY_CSV)
    write_landing_file(folder, "snapshots/03-04-2021.csv", CURRENT_DAY_CSV)
    for index, body in enumerate(RESPONSES, start=1):
        write_landing_file(folder, f"feed/{index:04}.json", body)
    return str(folder / "snapshots"), str(folder / "feed")
