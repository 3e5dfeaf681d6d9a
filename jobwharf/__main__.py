from jobwharf.cli import main

main()
