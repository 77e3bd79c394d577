SELECT decode(data) AS json_str FROM bus_records
