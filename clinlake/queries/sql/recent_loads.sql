SELECT * FROM load_watermark ORDER BY load_id DESC LIMIT 5
