SELECT * FROM chunks WHERE departments IN ('Finance', 'IT/Ops', '007', '*')
