-- Meeting start as Asia/Kolkata wall time.
SELECT reservation_id, strftime(timezone('Asia/Kolkata', start_time), '%d-%b-%Y %I:%M %p') AS start_label FROM reservations
