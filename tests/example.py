"""An example clinic dataset small enough to verify by hand. All people and values are synthetic."""

from datetime import date
from pathlib import Path

AS_OF = date(2026, 1, 1)

FILES = {
    "patients": """\
patient_id,first_name,last_name,gender,date_of_birth,state,email,signup_at
P1, aDA ,LOVE,f,1996-12-31, ca ,ADA@EXAMPLE.COM,2024-01-01 09:00:00
P1, aDA ,LOVE,f,1996-12-31, ca ,ADA@EXAMPLE.COM,2024-01-01 09:00:00
P2,mary ann,stone,Female,04/03/1982,CA,,2024-01-02 09:00:00
P3,Cy,Reed,,1967/07/15,tx,cy@example.com,2024-01-03 09:00:00
P4,Di,Moss,MALE,1997-01-01,CA,,2024-01-04 09:00:00
P5,Ed,Park,M,1966-06-01,CA,,2024-01-05 09:00:00
""",
    "appointments": """\
appointment_id,patient_id,provider_name,appointment_type,scheduled_at,status,duration_minutes,price_usd
A1,P1,Dr. A,Intake,2024-01-10 10:00:00,COMPLETED,30,149.0
A1,P1,Dr. A,Intake,2024-01-10 10:00:00,COMPLETED,30,149.0
A2,P1,Dr. B,Check-up,2024-01-20 10:00:00,No Show,-10,79.0
A3,P2,Dr. A,Intake,2024-01-31 23:59:59,completed,,149.0
A4,P2,Dr. B,Results,2024-02-01 00:00:00,Canceled,0,59.0
A5,P3,Dr. A,Check-up,2024-04-05 10:00:00,Completed,20,79.0
A6,P3,Dr. B,Results,2024-05-05 10:00:00,completed,45,59.0
A7,P9,Dr. A,Check-up,2024-04-06 10:00:00,completed,20,79.0
""",
    "lab_results": """\
result_id,patient_id,test_name,result_value,unit,collected_at
L1,P1,Sugar,5.6,%,2024-01-10 08:00:00
L2,P2,Sugar,5.8,%,2024-01-11 08:00:00
L3,P3,Vitamin,29.0,ng/mL,2024-02-01 08:00:00
L4,P3,Vitamin,N/A,ng/mL,2024-02-01 09:00:00
L5,P9,Vitamin,30.0,ng/mL,2024-02-02 08:00:00
L6,P1,Iron,900.0,ng/mL,2024-02-03 08:00:00
""",
    "lab_reference_ranges": """\
test_name,unit,normal_low,normal_high
Sugar,%,4.0,5.6
Vitamin,ng/mL,30,100
""",
}


def header(entity: str) -> str:
    """Return the header line of an entity's CSV file."""
    return FILES[entity].splitlines()[0]


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write text files verbatim under `output_dir` and return its path."""
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def write_export(output_dir: Path, **extra_lines: str) -> str:
    """Write the example dataset as one CSV file per entity, appending any `extra_lines` for that entity."""
    return write_files(
        output_dir,
        {
            f"{entity}.csv": text + extra_lines.get(entity, "")
            for entity, text in FILES.items()
        },
    )
