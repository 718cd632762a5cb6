SELECT * FROM $fan_out
