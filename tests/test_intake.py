import datetime as dt
import os

from tarifa.streaming import intake


def test_log_of_many_small_files_is_read_in_one_batch(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 12)
    columns = "upload_id bigint, extension string, size_bytes bigint, uploaded_at timestamp, received_at timestamp"
    for i in range(6):
        # Each file repeats the upload of the file before it, as redelivered notifications do.
        rows = [(k, "XLSX" if k % 2 else "pdf", 10, day, day + dt.timedelta(hours=20 * k)) for k in (i, i + 1)]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/catalog_files.parquet")
    state = f"{tmp_path}/state"
    found = intake.upload_intake(spark, str(tmp_path), state).collect()
    assert [tuple(r) for r in found] == [(day.date(), 7, 5, 3, 70)]
    assert [name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()] == ["0"]
