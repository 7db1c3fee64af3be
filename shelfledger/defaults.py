"""Default business settings, which callers can override per job."""

# Timestamps are stored in UTC; windows, days and weeks are interpreted in this time zone.
LOCAL_TIMEZONE = "Asia/Kolkata"

# The period when incorrect prices were in effect, and the time the price lists were corrected.
AUDIT_WINDOW = ("2023-03-20", "2023-03-22")
REPRICING_CUTOFF = "2023-03-21 15:03:12.433"

# The picking warehouse, and the name used for it by documents and stores.
PICK_WAREHOUSE = "PICK-A"
HUB_WAREHOUSE = "HUB-A"

# Maximum requests per batch accepted by the store app.
UPLOAD_BATCH_SIZE = 600

# Maximum items per key-value table write, and maximum product SKUs per warehouse system upload.
WRITE_BATCH_SIZE = 25
SKU_BATCH_SIZE = 1000

# Phone number prefix and role assigned to new field staff.
DIAL_CODE = "+91"
FIELD_ROLE = "SAE"

# The sender address of issues raised by the store app, and the minimum order limit for every store.
APP_SENDER = "app@stores.example"
LIMIT_FLOOR = 40
