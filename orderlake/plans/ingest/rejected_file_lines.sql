SELECT export, file_name, line FROM judged_lines WHERE NOT is_accepted
